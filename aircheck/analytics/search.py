"""Keyword search over episode titles and descriptions.

Input is partitioned by episode ID, so counting terms within an episode needs no shuffle. Stop words and queries
are applied through joins, which Spark broadcasts only when those tables are small enough.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.functions.text import highlight, split_text_segments, tokens
from aircheck.operators.joins import join_aggregate
from aircheck.operators.ranking import top_k_per_group
from aircheck.operators.rows import with_column_evaluated_once
from aircheck.sources.workspace import checkpointed

# BM25 term saturation and length normalisation (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
B = 0.75

Stemmer = Callable[[Column], Column]


def tokenize_episodes(episodes: DataFrame) -> DataFrame:
    """Explode titles and descriptions into one row per ``term``, with ``in_title`` and its ``position`` in the field."""
    texts = episodes.select(
        "*", F.posexplode(F.array("title", "description")).alias("field", "text")
    )
    return texts.select(
        "*",
        (F.col("field") == 0).alias("in_title"),
        F.posexplode(tokens("text")).alias("position", "term"),
    ).drop("title", "description", "field", "text")


def _remove_stop_words(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    return terms.join(
        lexicon.filter("is_stop").select(F.col("word").alias("term")),
        "term",
        "left_anti",
    )


def _stem_terms(terms: DataFrame, stem: Stemmer | None) -> DataFrame:
    return (
        with_column_evaluated_once(terms, "term", stem(F.col("term")))
        if stem
        else terms
    )


def extract_query_terms(
    searches: DataFrame, lexicon: DataFrame, stem: Stemmer | None = None
) -> DataFrame:
    """Return the distinct terms of each search, excluding stop words."""
    terms = searches.select("search_id", F.explode(tokens("query_text")).alias("term"))
    return _stem_terms(_remove_stop_words(terms, lexicon), stem).distinct()


def build_inverted_index(episodes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build an inverted index with total and title occurrence counts per term and episode."""
    counts = (
        tokenize_episodes(episodes)
        .groupBy("term", "episode_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("in_title").alias("title_occurrences"),
        )
    )
    return _remove_stop_words(counts, lexicon)


def compute_term_statistics(index: DataFrame) -> DataFrame:
    """Count episodes and occurrences per term in the output of :func:`build_inverted_index`."""
    return index.groupBy("term").agg(
        F.count("*").alias("episodes"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("title_occurrences").alias("title_occurrences"),
    )


def rank(
    episodes: DataFrame,
    searches: DataFrame,
    lexicon: DataFrame,
    count: int = 10,
    stem: Stemmer | None = None,
) -> DataFrame:
    """Return the top ``count`` episodes per search by BM25, matching any query term. ``stem`` is an optional stemmer."""
    query_terms = extract_query_terms(searches, lexicon, stem)
    frequencies = checkpointed(
        _compute_term_frequencies(episodes, query_terms, lexicon, stem)
    )
    corpus_size, corpus_length = frequencies.agg(
        F.count_if(F.isnull("term")), F.sum("frequency")
    ).first()
    return get_top_hits(
        compute_bm25_scores(frequencies, query_terms, corpus_size, corpus_length), count
    )


def compute_bm25_scores(
    frequencies: DataFrame,
    query_terms: DataFrame,
    corpus_size: int,
    corpus_length: int | None,
) -> DataFrame:
    """Compute the BM25 ``score`` per search and matching episode from term ``frequency`` and document ``length``."""
    avg_doc_length = corpus_length / corpus_size if corpus_length else 1.0
    doc_frequency = F.count("*")
    idf = F.log(1 + (corpus_size - doc_frequency + 0.5) / (doc_frequency + 0.5))
    weighted_terms = query_terms.join(
        frequencies.groupBy("term").agg(idf.alias("rarity")), "term"
    )
    tf = F.col("frequency")
    saturated_tf = (
        (BM25_K1 + 1)
        * tf
        / (tf + BM25_K1 * (1 - B + B * F.col("length") / avg_doc_length))
    )
    return (
        join_aggregate(frequencies, weighted_terms, "term")
        .groupBy("search_id", "episode_id")
        .agg(F.sum(F.col("rarity") * saturated_tf).alias("score"))
    )


def get_top_hits(scores: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` results of :func:`compute_bm25_scores` per search, with their rank as ``place``."""
    # Round to six decimals so that floating-point summation order does not affect tie-breaking.
    ranked = top_k_per_group(
        scores, ["search_id"], [F.round("score", 6).desc(), "episode_id"], count
    )
    return ranked.select("search_id", "place", "episode_id", "score")


def _compute_term_frequencies(
    episodes: DataFrame,
    query_terms: DataFrame,
    lexicon: DataFrame,
    stem: Stemmer | None,
) -> DataFrame:
    """Compute each episode's document ``length`` and the ``frequency`` of each query term in it.

    All other terms are aggregated under a null term. Every episode has this null-term row.
    """
    words = F.array_append(
        tokens(F.concat_ws(" ", "title", "description")), F.lit(None).cast("string")
    )
    grouped_terms = episodes.select(
        "episode_id", F.explode(words).alias("term")
    ).groupBy("episode_id", "term")
    terms = _stem_terms(
        _remove_stop_words(
            grouped_terms.agg(F.count("term").alias("frequency")), lexicon
        ),
        stem,
    )
    return (
        join_aggregate(
            terms,
            query_terms.select("term", F.col("term").alias("match")).distinct(),
            "term",
            how="left",
        )
        .groupBy("episode_id", F.col("match").alias("term"))
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("length", F.sum("frequency").over(Window.partitionBy("episode_id")))
    )


def highlight_matching_titles(
    episodes: DataFrame, searches: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the titles matching each search, with matches highlighted and the original spelling preserved."""
    return (
        episodes.select("episode_id", "title", F.explode(tokens("title")).alias("term"))
        .join(extract_query_terms(searches, lexicon), "term")
        .groupBy("search_id", "episode_id", "title")
        .agg(
            F.collect_set("term").alias("terms"),
            F.count("*").cast("int").alias("matches"),
        )
        .select(
            "search_id",
            "episode_id",
            highlight(split_text_segments("title"), "terms").alias("highlighted"),
            "matches",
        )
    )
