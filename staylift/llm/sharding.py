"""Build shuffled training shards of equal row counts with a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second permutes
each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random order of all rows,
which is split into shards. Rows cross the network once and never leave the JVM: Python only
generates their positions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from staylift.filesystem import write_atomically
from staylift.frames import broadcast_if_small, checkpointed, prepare_lookup_table
from staylift.llm.arrays import sizes_to_offsets

# Estimated memory per row, excluding its text.
_ROW_OVERHEAD_BYTES = 100

# A duplicated key is salted if its rows together exceed this fraction of a bucket's size.
_HOT_KEY_FRACTION = 1 / 4


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 42,
    bucket_bytes: int = 128 << 20,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Shuffle the rows and assign each a `shard` and a `slot` within it (contiguous from 0).

    Shard row counts differ by at most one. Each output partition is one bucket in its final order,
    which depends on the rows and arguments but not on the input partitioning. Duplicate texts are
    distributed like any other rows, and null is treated as a regular key value. Rows that match on
    all `key_columns` are all kept, in arbitrary relative order. They share a bucket unless they
    would fill a quarter of it, in which case the key is salted. Existing `shard` and `slot` columns
    are overwritten, and empty input returns an empty result. The input is scanned twice, or three
    times if it has hot keys, and must not change between scans.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("Need at least one shard and a positive bucket size.")
    documents = documents.drop("shard", "slot")
    key_hash = xxhash64(lit(seed), *key_columns).alias("draw")
    row_size = (
        coalesce(octet_length("text"), lit(0)) + lit(_ROW_OVERHEAD_BYTES)
    ).alias("size")
    hashed_rows = documents.select(struct("*").alias("row"), key_hash)
    row_stats = checkpointed(documents.select(key_hash, row_size))
    total_bytes = row_stats.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    hashed_rows, row_stats = _salt_hot_keys(
        hashed_rows, row_stats, _HOT_KEY_FRACTION * total_bytes / num_buckets
    )
    bucket = expr(f"int(pmod(draw, {num_buckets}))").alias("bucket")
    # Safe to collect: there is one count per second-pass task.
    bucket_counts = dict(row_stats.groupBy(bucket).count().collect())
    bucket_offsets = sizes_to_offsets(
        [bucket_counts.get(bucket_id, 0) for bucket_id in range(num_buckets)]
    )

    rank_in_bucket = expr("row_number() OVER (PARTITION BY bucket ORDER BY draw) - 1")
    num_rows = max(1, int(bucket_offsets[-1]))
    return (
        hashed_rows.select("*", bucket)
        .repartitionById(num_buckets, "bucket")
        .withColumn("arrival", rank_in_bucket)
        .select("row", _shuffled_position(bucket_offsets, seed).alias("position"))
        .withColumn("shard", expr(f"int(position * {num_shards} DIV {num_rows})"))
        .selectExpr(
            "row",
            "shard",
            f"position - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards} AS slot",
        )
        .sortWithinPartitions("shard", "slot")
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Atomically write the output of `shuffle_into_shards` to a new path and read it back.

    Each shard is a directory of Parquet files; reading them in filename order gives slot order.
    """
    writer = sharded.write.partitionBy("shard").option("compression", "zstd")
    write_atomically(sharded.sparkSession, path, writer.parquet)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(size: int, seed: Sequence[int]) -> np.ndarray:
    """Return a uniformly random permutation of `range(size)` using the Fisher-Yates shuffle."""
    permutation = np.arange(size)
    swap_indices = np.random.default_rng(seed).integers(0, permutation, endpoint=True)
    view = permutation.data
    swap_indices = swap_indices.data
    for i in range(size - 1, 0, -1):
        j = swap_indices[i]
        view[i], view[j] = view[j], view[i]
    return permutation


def _salt_hot_keys(
    hashed_rows: DataFrame, row_stats: DataFrame, threshold_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Give each row of a hot key its own hash, and return all rows and their hashes.

    The salt is a per-key row number, computed within each input partition and then offset.
    """
    hot_keys = checkpointed(
        row_stats.groupBy("draw")
        .agg(F.sum("size").alias("size"), count("*").alias("copies"))
        .filter((col("copies") > 1) & (col("size") > threshold_bytes))
        .select("draw")
    )
    if not (num_hot_keys := hot_keys.count()):
        return hashed_rows, row_stats
    hot_keys = broadcast_if_small(hot_keys, num_hot_keys)
    hot_rows = checkpointed(
        hashed_rows.join(hot_keys, "draw", "left_semi").withColumn(
            "lane", spark_partition_id()
        )
    )
    offset_expr = "sum(count) OVER (PARTITION BY draw ORDER BY lane) - count AS before"
    partition_offsets = (
        hot_rows.groupBy("draw", "lane").count().selectExpr("draw", "lane", offset_expr)
    )
    salt_expr = "before + row_number() OVER (PARTITION BY draw, lane ORDER BY draw)"
    # Checkpoint before use so that a task retry cannot change the row numbers.
    salted_rows = checkpointed(
        hot_rows.join(
            prepare_lookup_table(partition_offsets), ["draw", "lane"]
        ).selectExpr("row", f"xxhash64(draw, {salt_expr}) AS draw")
    )
    return (
        hashed_rows.join(hot_keys, "draw", "left_anti").unionByName(salted_rows),
        row_stats.join(hot_keys, "draw", "left_anti")
        .select("draw")
        .union(salted_rows.select("draw")),
    )


def _shuffled_position(bucket_offsets: np.ndarray, seed: int) -> Column:
    """Compute a row's global shuffled position from its `bucket` and rank within it (`arrival`)."""

    @arrow_udf("long")
    def compute_positions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_bucket, permutation = None, None
        for buckets, ranks in batches:
            buckets = buckets.to_numpy()
            positions = ranks.to_numpy().astype(np.int64)
            for bucket in np.unique(buckets).tolist():
                if bucket != current_bucket:
                    size = bucket_offsets[bucket + 1] - bucket_offsets[bucket]
                    current_bucket = bucket
                    permutation = fisher_yates(size, [seed % 2**64, bucket])
                in_bucket = buckets == bucket
                positions[in_bucket] = (
                    bucket_offsets[bucket] + permutation[positions[in_bucket]]
                )
            yield pa.array(positions)

    return compute_positions("bucket", "arrival")
