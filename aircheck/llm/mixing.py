"""Weighted sampling of sources, using only built-in functions and without sorting the documents.

Each document gets a deterministic sampling hash (``draw``). A source's target is a number of full passes plus a
remainder, which is filled with the documents whose hash is below a threshold. A histogram of word counts by hash prefix
identifies the bucket containing the threshold, and only that bucket is refined with more bits, until it holds a single
hash. Thresholds for multiple budgets are computed together, and a larger budget's mix is a superset of a smaller one's.

Documents are never split, so a source misses its target by at most half the word count of one hash value. Size is the
number of words delimited by ASCII whitespace; null text has size 0. A null source is treated as a separate source.
Every row counts, even if ``doc_id`` is null; rows with the same id and text have the same hash.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.llm.frames import (
    Materializer,
    broadcast_if_small,
    with_row_index,
    scratch_tables,
    stored,
)
from aircheck.operators.rows import union_all

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 12


class MixPlan(NamedTuple):
    """A sampling plan: document ``sizes`` and the sampling ``quotas`` for each source and budget."""

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's size, source size, source target, ``copies`` and sampled words (``taken``) per budget."""
        joined = self.sizes.join(broadcast_if_small(self.quotas), "origin").withColumn(
            "copies", _num_copies()
        )
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "origin.source",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Resample ``docs`` for one of the planned budgets, dropping or repeating rows and preserving all columns."""
        quotas = broadcast_if_small(self.quotas.filter(F.col("budget") == budget))
        joined = docs.select(
            F.struct("*").alias("row"), *_source_key_and_hash(self.seed)
        ).join(quotas, "origin")
        return joined.select(
            "row", F.explode(F.array_repeat(F.lit(0), _num_copies().cast("int")))
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_passes: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a multiple of the total word count of ``docs``, across sources by weight.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence cycled over the sources in
    code point order, nulls last. Each target is capped at ``max_passes`` times the source size, and the excess is
    redistributed to the other sources. Budget that cannot be allocated is left unused.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    sizes = stored(
        docs.select("doc_id", word_count.alias("size"), *_source_key_and_hash(seed))
    )
    with scratch_tables(docs.sparkSession) as materialize:
        totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        sources = materialize(_assign_weights(totals, weights, materialize))
        targets = union_all(
            *(
                _allocate_budget(sources, budget, max_passes)
                for budget in sorted(set(budgets))
            )
        )
        passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = targets.withColumn("passes", passes)
        remainder = F.col("target") - F.col("passes") * F.col("source_size")
        thresholds = _compute_sampling_thresholds(
            sizes,
            targets.select("origin", "budget", remainder.alias("wanted")),
            materialize,
        )
        return MixPlan(
            sizes,
            stored(
                targets.join(thresholds, ["origin", "budget"], "left").fillna(
                    0, "threshold"
                )
            ),
            seed,
        )


def _source_key_and_hash(seed: int) -> list[Column]:
    """Return a null-safe join key (the source wrapped in a struct) and the row's sampling hash."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", F.lit(seed)), 64 - _SAMPLE_HASH_BITS
    )
    return [F.struct("source").alias("origin"), sample_hash.alias("draw")]


def _num_copies() -> Column:
    return F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")


def _assign_weights(
    sources: DataFrame, weights: Weights, materialize: Materializer
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, source)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_row_index(sources, [source.asc_nulls_last()], "rank", materialize)
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", F.get(weight_array, (F.col("rank") % len(weights)).cast("int"))
    ).drop("rank")


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    capacity = F.col("source_size") * float(max_passes)
    level = 0.0
    while True:
        is_capped = capacity < F.col("weight") * level
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            target = F.least(capacity, F.col("weight") * level)
            return sources.select(
                "origin",
                F.lit(float(budget)).alias("budget"),
                "source_size",
                target.alias("target"),
            )
        level = next_level


def _compute_sampling_thresholds(
    sizes: DataFrame, remainders: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find the hash threshold per ``origin`` and ``budget`` whose sampled word count is closest to ``wanted``."""
    pending = remainders.withColumn("prefix", F.lit(0))
    resolved = []
    bucket_window = Window.partitionBy("origin", "budget").orderBy("bucket")
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        histogram = (
            sizes.withColumn("prefix", F.shiftright("draw", shift + _BITS_PER_LEVEL))
            .join(broadcast_if_small(pending), ["origin", "prefix"])
            .groupBy(
                "origin",
                "budget",
                "wanted",
                F.shiftright("draw", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        remaining_words = F.col("wanted") - (
            F.sum("words").over(bucket_window) - F.col("words")
        )
        boundaries = materialize(
            histogram.withColumn("wanted", remaining_words).filter(
                "0 < wanted AND wanted <= words"
            )
        )
        threshold = F.col("low") + (2 * F.col("wanted") >= F.col("words")).cast("long")
        resolved.append(
            boundaries.filter("low = high").select(
                "origin", "budget", threshold.alias("threshold")
            )
        )
        pending = boundaries.filter("low < high").select(
            "origin", "budget", "wanted", F.col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
    return union_all(*resolved)
