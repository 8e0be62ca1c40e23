"""General DataFrame helpers that keep jobs safe at scale."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylift.errors import InputError
from staylift.filesystem import get_shared_dir
from staylift.functions.sql import quote

# Broadcast threshold in rows. These tables are narrow, so it amounts to tens of megabytes at most.
BROADCAST_ROWS = 250_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialised DataFrame by `key` if it has fewer partitions than cores.

    Use this before expensive per-row work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint if the row count allows; larger inputs rely on a skew-aware shuffle."""
    return broadcast(df) if max_row_count <= BROADCAST_ROWS else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint and count the smaller side of a join, and broadcast it if it is small enough."""
    checkpointed_df = checkpointed(df)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on one or more shared key columns, treating nulls as equal, as `groupBy` does."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined_df.drop(*right_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `InputError` if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per feature."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads, overlapping their Spark jobs to use idle cores."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
