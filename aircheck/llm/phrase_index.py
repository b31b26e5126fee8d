"""A positional inverted index in Parquet, with phrase and proximity search. Uses only built-in functions.

The index is sharded by document: each task indexes its own partition, so building it needs no shuffle and the posting
list of a very common term is spread across all shards. Within a shard, each term's postings are stored together.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.llm.frames import Materializer, broadcast_if_small, scratch_tables, stored
from aircheck.llm.words import extract_alphanumeric_words, ascii_lower

# End-of-document sentinel, safe because words are never empty. Its posting also stores the ``doc_id``.
_END = ""
_MAX_PUSHDOWN_TERMS = 200
_NEIGHBOURHOOD_BITS = 5


def extract_terms(text: Column) -> Column:
    """Tokenize text into normalized index terms."""
    return F.transform(extract_alphanumeric_words(text), ascii_lower)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return the ``term`` and ``position`` of every word in every row, sorted for storage.

    Each row gets a surrogate key ``doc``, so null and duplicate ids are safe. Null text has no words.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
    words_with_sentinel = F.concat(
        extract_alphanumeric_words(F.col("text")), F.array(F.lit(_END))
    )
    words = texts.select(
        "doc", "doc_id", F.posexplode(words_with_sentinel).alias("position", "word")
    )
    doc_id = F.when(F.col("word") == _END, F.col("doc_id"))
    postings = words.select(
        ascii_lower(F.col("word")).alias("term"),
        "doc",
        "position",
        doc_id.alias("doc_id"),
    )
    # Sorting by the term's hash uses radix sort, and page indexes on the hash let searches skip other terms' postings.
    return postings.withColumn("slot", F.hash("term")).sortWithinPartitions("slot")


@dataclass(frozen=True)
class PhraseIndex:
    """Phrase search over the materialized output of ``build_postings``."""

    table: DataFrame

    def documents(self) -> DataFrame:
        """Return the surrogate key ``doc``, ``doc_id`` and ``n_words`` of each indexed row."""
        sentinels = self.table.filter(
            (F.col("slot") == F.hash(F.lit(_END))) & (F.col("term") == _END)
        )
        return sentinels.select(
            "doc", "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``doc``, ``start`` and ``end`` for every match of ``phrases`` (a unique ``phrase_id`` and ``terms``).

        A match contains the terms in order within word positions ``[start, end)``, with at most ``slop`` intervening
        words in total. Only the shortest match is returned for each start. An empty phrase matches nothing.

        Candidate starts are the positions of the phrase's rarest term minus its offset. They are pruned with the second
        rarest term, and the longer posting lists of the other terms are only checked near the remaining candidates.
        """
        with scratch_tables(phrases.sparkSession) as materialize:
            terms = phrases.select(
                "phrase_id", F.size("terms").alias("length"), F.posexplode("terms")
            )
            terms = terms.withColumnsRenamed({"pos": "offset", "col": "term"})
            postings = self._lists_for(terms)
            terms = materialize(_rank_by_rarity(terms, postings))
            starts = materialize(_find_candidate_starts(terms, postings, slop))
            return stored(_verify_matches(starts, terms, postings, slop, materialize))

    def _lists_for(self, terms: DataFrame) -> DataFrame:
        """Read the postings, using predicate pushdown to skip pages when there are few enough terms."""
        term_hashes = [
            row[0]
            for row in terms.select(F.hash("term"))
            .distinct()
            .take(_MAX_PUSHDOWN_TERMS + 1)
        ]
        table = (
            self.table
            if len(term_hashes) > _MAX_PUSHDOWN_TERMS
            else self.table.filter(F.col("slot").isin(term_hashes))
        )
        return table.filter(F.col("term") != _END).select("term", "doc", "position")


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )


def _explode_shifts(slop: int) -> Column:
    return F.explode(F.lit(list(range(slop + 1))))


def _rank_by_rarity(terms: DataFrame, postings: DataFrame) -> DataFrame:
    frequencies = _filter_postings(postings, terms).groupBy("term").count()
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        terms.join(frequencies, "term", "left")
        .withColumn("rank", F.row_number().over(rarity_window))
        .drop("count")
    )


def _expand_candidate_positions(
    starts: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Expand each candidate start into every allowed ``position`` and ``shift`` of the given ``terms``."""
    shifted = broadcast_if_small(
        terms.withColumn("shift", _explode_shifts(slop)).filter(
            "offset > 0 OR shift = 0"
        )
    )
    return starts.join(shifted, "phrase_id").withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )


def _find_candidate_starts(
    terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    rarest = terms.filter(F.col("rank") == 1).withColumn("shift", _explode_shifts(slop))
    start = F.col("position") - F.col("offset") - F.col("shift")
    starts = postings.join(broadcast_if_small(rarest), "term").select(
        "phrase_id", "doc", start.alias("start")
    )
    second_rarest = terms.filter(F.col("rank") == F.least(F.lit(2), "length"))
    confirmed = _expand_candidate_positions(starts, second_rarest, slop).join(
        _filter_postings(postings, second_rarest),
        ["doc", "position", "term"],
        "left_semi",
    )
    return confirmed.select("phrase_id", "doc", "start").distinct()


def _verify_matches(
    starts: DataFrame,
    terms: DataFrame,
    postings: DataFrame,
    slop: int,
    materialize: Materializer,
) -> DataFrame:
    candidates = _expand_candidate_positions(starts, terms, slop)
    block_key = F.xxhash64("doc", F.shiftright("position", _NEIGHBOURHOOD_BITS)).alias(
        "neighbourhood"
    )
    candidate_blocks = broadcast_if_small(
        materialize(candidates.select(block_key).distinct())
    )
    nearby_postings = _filter_postings(
        postings.select("*", block_key).join(
            candidate_blocks, "neighbourhood", "left_semi"
        ),
        terms,
    )
    term_hits = (
        candidates.join(nearby_postings, ["doc", "position", "term"], "left_semi")
        .groupBy("phrase_id", "doc", "start", "length")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "shift"))).alias("found"))
    )

    def match_next_term(acc: Column, term: Column) -> Column:
        """Greedily match each term at its first position after the previous term."""
        is_next = (term["offset"] == acc["offset"] + 1) & (
            term["shift"] >= acc["shift"]
        )
        return F.when(is_next, term).otherwise(acc)

    initial_state = F.struct(F.lit(-1), F.lit(0)).cast(
        "struct<offset: int, shift: int>"
    )
    prefix_matches = term_hits.withColumn(
        "last", F.aggregate("found", initial_state, match_next_term)
    )
    end = (F.col("start") + F.col("length") + F.col("last.shift")).alias("end")
    return prefix_matches.filter(F.col("last.offset") == F.col("length") - 1).select(
        "phrase_id", "doc", "start", end
    )
