"""Predict what a station will air next from its schedule history."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.functions.content import CONTENT_TYPES
from aircheck.functions.times import add_seconds, is_weekend, minute_of_day, utc_date
from aircheck.ingest.history import transitions
from aircheck.operators.joins import join_aggregate
from aircheck.operators.ranking import top_k_per_group
from aircheck.sources.workspace import checkpointed


def compute_transition_probabilities(broadcasts: DataFrame) -> DataFrame:
    """Compute the empirical probability of each next content type, given the station and current type."""
    counts = (
        transitions(broadcasts)
        .groupBy("station_id", "content_type", "next_type")
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("station_id", "content_type")
    )
    return counts.withColumn("probability", F.col("transitions") / outgoing_total)


def get_top_show_per_slot(broadcasts: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Return the show that starts on the most days in each of a station's weekday and weekend time slots."""
    slot_key = ["slot_minute", "station_id", "is_weekend"]
    minute = minute_of_day("broadcast_start")
    starts = checkpointed(
        broadcasts.select(
            "station_id",
            is_weekend("broadcast_start").alias("is_weekend"),
            (minute - minute % slot_minutes).alias("slot_minute"),
            "current_show.show_id",
            utc_date("broadcast_start").alias("day"),
        )
        .dropna()
        .distinct()
    )
    per_show = starts.groupBy(*slot_key, "show_id").agg(F.count("*").alias("show_days"))
    per_slot = starts.groupBy(*slot_key).agg(F.count_distinct("day").alias("slot_days"))
    return (
        top_k_per_group(per_show, slot_key, [F.desc("show_days"), "show_id"], 1)
        .join(per_slot, slot_key)
        .select(
            "station_id",
            "is_weekend",
            "slot_minute",
            "show_id",
            "show_days",
            "slot_days",
        )
        .withColumn("confidence", F.col("show_days") / F.col("slot_days"))
    )


# Features of the current broadcast available at prediction time, from the most general context to the most specific.
# End time is the most predictive feature, because programmes start at fixed clock times.
_CONTEXT_FEATURES = (
    ("content_type",),
    ("family", "content_type"),
    ("station_id", "content_type", "ends_on_mark"),
    ("family", "content_type", "ends_on_mark", "end_minute"),
    ("station_id", "is_weekend", "end_minute_of_day", "ends_on_mark"),
)
_SMOOTHING_CANDIDATES = (1, 2, 4, 8, 16, 32)


@dataclass(frozen=True)
class NextContentModel:
    """Predicts the next content type from transition counts, smoothing each context towards the more general one.

    A context with ``n`` observations has weight ``n / (n + smoothing)``, so an unseen station or time of day
    backs off to the station family and finally to the content type alone.
    """

    counts: tuple[DataFrame, ...]
    smoothing: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "NextContentModel":
        """Count transitions per context and select the smoothing value that maximises leave-one-out log-likelihood."""
        features = _with_features(examples)
        label_counts = F.array(
            *(F.count_if(F.col("next_type") == label) for label in CONTENT_TYPES)
        )
        counts = tuple(
            features.groupBy(*context).agg(label_counts.alias(f"seen_{level}"))
            for level, context in enumerate(_CONTEXT_FEATURES)
        )
        label_index = (
            F.array_position(F.lit(list(CONTENT_TYPES)), F.col("next_type")).cast("int")
            - 1
        )
        (best_smoothing,) = (
            _with_context_counts(examples, counts)
            .withColumn("smoothing", F.explode(F.lit(list(_SMOOTHING_CANDIDATES))))
            .groupBy("smoothing")
            .agg(
                F.sum(
                    F.log(
                        _estimate_probability(
                            label_index, F.col("smoothing"), left_out=1
                        )
                    )
                ).alias("likelihood")
            )
            .agg(F.max_by("smoothing", F.struct("likelihood", "smoothing")))
            .first()
        )
        return cls(counts, best_smoothing or _SMOOTHING_CANDIDATES[0])

    def predict(self, broadcasts: DataFrame) -> DataFrame:
        """Add the most likely next content type as ``predicted_next`` and its probability as ``confidence``."""
        candidates = [
            F.struct(
                _estimate_probability(F.lit(index), self.smoothing).alias("confidence"),
                F.lit(label).alias("predicted_next"),
            )
            for index, label in enumerate(CONTENT_TYPES)
        ]
        scored = _with_context_counts(broadcasts, self.counts).withColumn(
            "best", F.greatest(*candidates)
        )
        return scored.select(
            *broadcasts.columns, "best.predicted_next", "best.confidence"
        )


def _with_features(broadcasts: DataFrame) -> DataFrame:
    # Shows are often listed as ending one second before the next broadcast starts.
    transition_time = add_seconds("broadcast_end", 1)
    minute = F.coalesce(minute_of_day(transition_time), F.lit(-1))
    return broadcasts.withColumns(
        {
            "family": F.substring_index("station_id", "_", 1),
            "is_weekend": is_weekend("broadcast_start"),
            "ends_on_mark": F.coalesce(
                F.unix_seconds(transition_time) % 60 <= 1, F.lit(False)
            ),
            "end_minute_of_day": minute,
            "end_minute": minute % 60,
        }
    )


def _with_context_counts(
    broadcasts: DataFrame, counts: tuple[DataFrame, ...]
) -> DataFrame:
    df = _with_features(broadcasts)
    for context, context_counts in zip(_CONTEXT_FEATURES, counts):
        df = join_aggregate(df, context_counts, *context, how="left")
    return df


def _estimate_probability(
    label_index: Column, smoothing: Column | float, left_out: int = 0
) -> Column:
    """Estimate the probability of the content type at ``label_index``, holding out ``left_out`` of its observations."""
    probability = F.lit(1 / len(CONTENT_TYPES))
    for level in range(len(_CONTEXT_FEATURES)):
        counts = F.col(f"seen_{level}")
        label_count = F.coalesce(F.get(counts, label_index) - left_out, F.lit(0))
        total = F.coalesce(
            sum(counts[index] for index in range(len(CONTENT_TYPES))) - left_out,
            F.lit(0),
        )
        probability = (label_count + smoothing * probability) / (total + smoothing)
    return probability


def backtest_next_content(broadcasts: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit the model on transitions completed before ``cutoff`` and return predictions for the rest."""
    input_cols = (
        "seq",
        "station_id",
        "content_type",
        "broadcast_start",
        "broadcast_end",
    )
    examples = checkpointed(
        transitions(broadcasts).select(*input_cols, "next_type", "next_start")
    )
    is_train = F.col("next_start") < F.lit(cutoff)
    predictions = NextContentModel.fit(examples.filter(is_train)).predict(
        examples.filter(~is_train)
    )
    return predictions.select(
        "seq",
        "station_id",
        "content_type",
        F.col("next_type").alias("actual_next"),
        "predicted_next",
        "confidence",
    )
