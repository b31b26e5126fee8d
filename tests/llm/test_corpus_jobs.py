"""Tests for the named corpus jobs and the corpus pipeline, run on generated tables."""

import html
import re
from collections import Counter
from itertools import accumulate

import duckdb
import pytest

import corpus_pipeline
from aircheck.llm import queries, queries_sql
from aircheck.llm.frames import stored
from tests.compare import assert_tables_equal


def run_sql(sql, data_dir, **tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(
                name,
                tables.get(name)
                or connection.read_parquet(f"{data_dir}/{name}.parquet"),
            )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, medium_data, name):
    assert_tables_equal(
        getattr(queries, name)(spark, medium_data),
        run_sql(getattr(queries_sql, name.upper()), medium_data),
    )


def test_identifies_languages_of_held_out_documents(spark, medium_data):
    docs_df = queries.read_corpus_table(spark, medium_data, "documents")
    rows = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang_pred == row.lang for row in rows
    ) > 0.98 * len(rows)


def test_extracts_articles_from_unseen_pages(spark, medium_data):
    pages_df = queries.read_corpus_table(spark, medium_data, "pages").select(
        "page_id", "html"
    )
    rows = (
        queries.page_main_text(spark, medium_data).join(pages_df, "page_id").collect()
    )

    def extract_article_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    assert len(rows) > 200 and sum(
        row.text == extract_article_text(row.html) for row in rows
    ) > 0.99 * len(rows)


def test_each_stage_processes_previous_stage_output(spark, small_data):
    docs_df = queries.read_corpus_table(spark, small_data, "documents")
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "12 34", "en", "src1", 5),
        (-3, "the and", None, None, 0),
        docs_df.first(),
    ]
    outputs = [
        stored(
            docs_df.union(spark.createDataFrame(edge_cases, docs_df.schema)).withColumn(
                "score", docs_df.n_chars
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(stored(stage(spark, outputs[-1], small_data)))
    *tables, tokens = (output.toArrow() for output in outputs)
    assert all(table.schema.names == [*docs_df.columns, "score"] for table in tables)
    input_ids, lang_filtered_ids, deduped_ids, clean_ids, mixed_ids = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )

    assert input_ids - lang_filtered_ids == {-1: 1, -2: 1}
    components = run_sql(
        queries_sql.NEAR_DUPLICATE_DOCUMENTS, small_data, documents=tables[1]
    )
    assert (
        deduped_ids
        == Counter(set(components["component_id"].to_pylist()))
        < lang_filtered_ids
    )
    contamination_rows = run_sql(
        queries_sql.BENCHMARK_CONTAMINATION, small_data, documents=tables[2]
    ).to_pylist()
    assert (
        clean_ids
        == Counter(
            row["doc_id"] for row in contamination_rows if not row["contaminated"]
        )
        < deduped_ids
    )
    assert set(mixed_ids) <= set(clean_ids) and set(mixed_ids.values()) == {1, 2}
    tokens = tokens.sort_by("start").to_pydict()
    assert tokens["doc_id"] == sorted(mixed_ids.elements())
    assert tokens["start"] == list(accumulate(map(len, tokens["ids"]), initial=0))[:-1]


def test_pipeline_handles_empty_corpus(spark, small_data, tmp_path):
    for name in ("documents", "benchmark"):
        queries.read_corpus_table(spark, small_data, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
