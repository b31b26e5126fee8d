"""Top-k entries per row of a sparse matrix product, without materializing the full product."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.operators.joins import cap_task_count
from aircheck.operators.ranking import top_k_per_group
from aircheck.operators.rows import explode_range

BLOCK_ENTRIES = 1_500_000

_DIGITS = 9
_TILE_KEYS = ("_rows", "_columns")


def top_k_dot_products(
    left: DataFrame, right: DataFrame, k: int, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Return the exact top ``k`` columns by ``score`` for each ``row``, with their rank in ``place``.

    ``left`` has (``row``, ``via``, ``value``) and ``right`` has (``via``, ``column``, ``value``), with positive values.
    Both should be cheap to read twice. ``via`` and ``column`` share an ID space, and a row's own ``via`` IDs are
    excluded from its results. Scores are dot products over ``via``, rounded to nine decimal places. Ties go to the
    smaller column ID.

    A single high-frequency ``via`` makes the product dense, so rows and columns are hash-partitioned into blocks of
    about ``block_entries`` entries. Each block pair is multiplied row by row in one task, which emits only the top
    ``k`` entries per row.
    """
    spark = left.sparkSession
    num_col_blocks = right.count() // block_entries + 1
    min_row_blocks = math.ceil(
        2 * spark.sparkContext.defaultParallelism / num_col_blocks
    )
    num_row_blocks = max(left.count() // block_entries + 1, min_row_blocks)
    block_counts = dict(zip(_TILE_KEYS, (num_row_blocks, num_col_blocks)))
    num_tasks = cap_task_count(spark, 2 * num_row_blocks * num_col_blocks)

    def group_by_tile(
        entries: DataFrame, hash_col: str, block_col: str, replica_col: str
    ):
        with_block = entries.withColumn(
            block_col, F.pmod(F.hash(hash_col), F.lit(block_counts[block_col]))
        )
        replicated = explode_range(
            with_block, replica_col, F.lit(0), F.lit(block_counts[replica_col] - 1)
        )
        return replicated.repartition(num_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    # Nested so that it is pickled by value and shipped to the executors.
    def compute_tile_top_k(left_block, right_block):
        import numpy as np
        import pyarrow as pa

        row_ids = (
            left_block["row"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        row_indices = row_ids.indices.to_numpy()
        via = left_block["via"].to_numpy()
        left_values = left_block["value"].to_numpy()
        right_block = right_block.sort_by("via")
        right_values = right_block["value"].to_numpy()
        col_ids, col_indices = np.unique(
            right_block["column"].to_numpy(), return_inverse=True
        )
        starts, ends = (
            np.searchsorted(right_block["via"].to_numpy(), via, side)
            for side in ("left", "right")
        )
        excluded_cols = np.where(
            np.isin(via, col_ids), np.searchsorted(col_ids, via), len(col_ids)
        )

        out_rows, out_cols, out_scores = [], [], []
        for row_index, entries in enumerate(
            np.split(np.lexsort((via, row_indices)), np.bincount(row_indices).cumsum())[
                :-1
            ]
        ):
            sums = np.zeros(len(col_ids) + 1)
            for start, end, left_value in zip(
                starts[entries].tolist(),
                ends[entries].tolist(),
                left_values[entries].tolist(),
            ):
                if start < end:
                    np.add.at(
                        sums,
                        col_indices[start:end],
                        left_value * right_values[start:end],
                    )
            sums[excluded_cols[entries]] = 0
            nonzero_cols = np.flatnonzero(sums > 0)
            scores = sums[nonzero_cols].round(_DIGITS)
            cutoff = np.partition(scores, -k)[-k] if len(scores) > k else 0
            candidates = np.flatnonzero(scores >= cutoff)
            top_indices = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            out_rows += [row_index] * len(top_indices)
            out_cols += col_ids[nonzero_cols[top_indices]].tolist()
            out_scores += scores[top_indices].tolist()
        out_row_ids = row_ids.dictionary.take(pa.array(out_rows, pa.int64()))
        return pa.table(
            {
                "row": out_row_ids,
                "column": pa.array(out_cols, pa.int64()),
                "score": pa.array(out_scores, pa.float64()),
            }
        )

    tiles = group_by_tile(left, "row", *_TILE_KEYS).cogroup(
        group_by_tile(right, "column", *reversed(_TILE_KEYS))
    )
    tile_top_k = tiles.applyInArrow(
        compute_tile_top_k,
        f"row {dict(left.dtypes)['row']}, column bigint, score double",
    )
    return top_k_per_group(tile_top_k, ["row"], [F.desc("score"), "column"], k)
