"""Clean streaming records and ingest them into append-only tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from staylift import filesystem
from staylift.features.claims import CLAIM_DEDUP_KEYS
from staylift.filesystem import PathLike
from staylift.sources.tables import Table, clean_table, rejected_rows
from staylift.sources.versioned import AppendTable
from staylift.streaming.runner import StreamingTable


def live_distinct_claims(claims: DataFrame, folder: PathLike) -> StreamingTable:
    """Deduplicate a claims stream, regardless of how late a claim or its resubmission arrives.

    Streaming `dropDuplicates` sends all duplicates of a claim to one task, so each Arrow batch is
    deduplicated before the shuffle. Only the state store determines whether a claim is new.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    claims = claims.select(*CLAIM_DEDUP_KEYS)
    deduped_df = claims.mapInArrow(deduplicate_batches, claims.schema).dropDuplicates()
    table = AppendTable(claims.sparkSession, folder, deduped_df.schema)
    return StreamingTable(
        deduped_df, folder, table.append, lambda: table.read().drop("version")
    )


def live_clean_rows(raw: DataFrame, table: Table, folder: PathLike) -> StreamingTable:
    """Write parsed scoring rows to `clean` and route rows with invalid keys to `quarantine`."""
    spark = raw.sparkSession
    clean = AppendTable(
        spark, filesystem.join(folder, "clean"), clean_table(raw, table).schema
    )
    quarantine = AppendTable(spark, filesystem.join(folder, "quarantine"), raw.schema)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        clean.append(clean_table(batch_df, table), version)
        quarantine.append(rejected_rows(batch_df), version)

    return StreamingTable(
        raw, folder, write_batch, lambda: clean.read().drop("version")
    )
