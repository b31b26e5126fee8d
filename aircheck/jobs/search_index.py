"""A persistent inverted index of episode notes, updated incrementally as they are revised."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aircheck.analytics import search
from aircheck.operators.ranking import latest
from aircheck.sources.inputs import read_path
from aircheck.sources.tables import KeyedTable, Table, save
from aircheck.sources.workspace import checkpointed

_TERMS_SCHEMA = (
    "term string, episode_no bigint, note_id bigint, occurrences bigint, shard int"
)
_EPISODES_SCHEMA = (
    "episode_no bigint, revised_at timestamp, note_id bigint, length bigint, shard int"
)
_REVISION_COLUMNS = ("revised_at", "note_id")
_NUM_SHARDS = 8
_MAX_PUSHDOWN_TERMS = 1000


class SearchIndex:
    """A search index stored as the ``terms``, ``episodes`` and ``lexicon`` tables under ``output``.

    A load appends postings for new revisions only, so its cost scales with the input size rather than the index size.
    ``episodes`` records each episode's current revision and is written last; postings of any other revision never
    match, and :meth:`compact` removes them.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._lexicon = f"{output}/lexicon"
        self._terms = Table(
            spark, f"{output}/terms", StructType.fromDDL(_TERMS_SCHEMA), "shard"
        )
        schema = StructType.fromDDL(_EPISODES_SCHEMA)
        self.episodes = KeyedTable(
            spark,
            f"{output}/episodes",
            schema,
            "shard",
            ["episode_no"],
            _REVISION_COLUMNS,
        )

    def load(self, notes: DataFrame, lexicon: DataFrame) -> None:
        """Index the notes that are newer than their episode's current revision. Loads are idempotent."""
        save(checkpointed(lexicon), self._lexicon)
        current_revisions = self.episodes.read().select(
            "episode_no", F.struct(*_REVISION_COLUMNS).alias("held")
        )
        latest_notes = latest(notes, ["episode_no"], _REVISION_COLUMNS).join(
            current_revisions, "episode_no", "left"
        )
        new_notes = checkpointed(
            latest_notes.filter(
                F.isnull("held") | (F.struct(*_REVISION_COLUMNS) > F.col("held"))
            )
        )
        texts = new_notes.select(
            F.struct("episode_no", "note_id").alias("episode_id"),
            "title",
            "description",
        )
        postings = checkpointed(
            search.build_inverted_index(texts, lexicon).select(
                "term", "episode_id.*", "occurrences"
            )
        )
        sharded = postings.withColumn("shard", _compute_shard("term")).hint(
            "rebalance", "shard"
        )
        self._terms.append(sharded.sortWithinPartitions("shard", "term"), regroup=False)

        lengths = postings.groupBy("episode_no").agg(
            F.sum("occurrences").alias("length")
        )
        revisions = (
            new_notes.select("episode_no", *_REVISION_COLUMNS)
            .join(lengths, "episode_no", "left")
            .fillna(0, "length")
        )
        self.episodes.upsert(
            revisions.withColumn("shard", _compute_shard("episode_no"))
        )

    def compact(self) -> None:
        """Remove stale and duplicate rows left by superseded revisions and interrupted loads."""
        self.episodes.compact()
        current_revisions = self.episodes.read()
        self._terms.rewrite(
            self._terms.partitions(),
            lambda df: df.join(current_revisions, "note_id", "semi").distinct(),
        )

    def search(self, queries: DataFrame, count: int = 10) -> DataFrame:
        """Return the top ``count`` currently indexed episodes by BM25 for each ``query_text``, with ``total_hits``."""
        query_terms = checkpointed(
            search.extract_query_terms(
                queries, read_path(self._spark, self._lexicon, "lexicon")
            )
        )
        revisions = self.episodes.read()
        frequencies = (
            self.postings_for(query_terms)
            .join(revisions.select("note_id", "length"), "note_id")
            .withColumnsRenamed(
                {"episode_no": "episode_id", "occurrences": "frequency"}
            )
            .distinct()
        )
        scores = checkpointed(
            search.compute_bm25_scores(
                frequencies,
                query_terms,
                *revisions.agg(F.count("*"), F.sum("length")).first(),
            )
        )
        totals = scores.groupBy("search_id").agg(F.count("*").alias("total_hits"))
        return (
            search.get_top_hits(scores, count)
            .withColumnRenamed("episode_id", "episode_no")
            .join(totals, "search_id")
        )

    def postings_for(self, query_terms: DataFrame) -> DataFrame:
        """Return each ``term``'s postings, using shard pruning and filter pushdown unless there are too many terms."""
        term_to_shard = dict(
            query_terms.select("term", _compute_shard("term"))
            .distinct()
            .take(_MAX_PUSHDOWN_TERMS + 1)
        )
        if len(term_to_shard) > _MAX_PUSHDOWN_TERMS:
            return self._terms.read().join(query_terms, "term", "left_semi")
        return self._terms.read(map(str, term_to_shard.values())).filter(
            F.col("term").isin(*term_to_shard)
        )


def index_notes(
    notes: DataFrame, lexicon: DataFrame, output: str, compact: bool = False
) -> DataFrame:
    """Merge episode notes into the search index and return each episode's current revision."""
    index = SearchIndex(notes.sparkSession, output)
    index.load(notes, lexicon)
    if compact:
        index.compact()
    return index.episodes.read()


def search_notes(
    spark: SparkSession, output: str, text: str, count: int = 10
) -> DataFrame:
    """Run a free-text query against an existing index of episode notes."""
    query = spark.range(1).select(
        F.col("id").alias("search_id"), F.lit(text).alias("query_text")
    )
    return (
        SearchIndex(spark, output)
        .search(query, count)
        .drop("search_id")
        .orderBy("place")
    )


def _compute_shard(col_name: str) -> Column:
    return F.pmod(F.hash(col_name), F.lit(_NUM_SHARDS))
