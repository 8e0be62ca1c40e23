"""Output directory for the tables, contact lists, models and reports of a job run."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from staylift import filesystem
from staylift.errors import InputError, MissingInputError
from staylift.filesystem import PathLike
from staylift.frames import run_concurrently
from staylift.sources.csv_files import write_csv
from staylift.sources.tables import Cohort, Table, locate_table, read_table

log = logging.getLogger(__name__)

LOGGED_TABLE_ROWS = 60


class RunFolder:
    """Named outputs under a root path. Each is written atomically and never overwritten.

    Writing to an existing name raises an error unless `resume` was called, in which case the
    existing output is reused and its computation is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike | None = None, label: str = "run"
    ):
        self.spark = spark
        self.root = filesystem.new_temp_path(spark, label) if path is None else path
        self._resuming = False
        log.info("Outputs of %s are in %s", label, self.root)

    def resume(self, run_signature: dict[str, str]) -> RunFolder:
        """Reuse the outputs of a previous attempt. Raise if its inputs or settings differ."""
        self._resuming = True
        if self.document("run", lambda: run_signature) != run_signature:
            raise InputError(f"{self.root} holds a run with other inputs or settings.")
        return self

    def path(self, name: str) -> str:
        return filesystem.join(self.root, name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to `<name>.parquet` and read it back."""
        if self._is_due(path := self.path(f"{name}.parquet")):
            filesystem.write_atomically(self.spark, path, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Like `table`, but take a callable so a resumed run can skip building the DataFrame."""
        if self._is_due(self.path(f"{name}.parquet")):
            return self.table(name, build_df())
        return self.read_table(name)

    def csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write a DataFrame to the directory `<name>.csv`, sorted across files in filename order.

        `partition_by` creates a subdirectory per combination of values. Sorting scans `df` twice,
        so it should already be materialized.
        """
        if self._is_due(path := self.path(f"{name}.csv")):
            sorted_df = df.orderBy(*partition_by, *order_by)
            filesystem.write_atomically(
                self.spark, path, lambda dest: write_csv(sorted_df, dest, partition_by)
            )
        return path

    def document(self, name: str, build_value: Callable[[], Any]) -> Any:
        """Write a small value to `<name>.json` and read it back."""
        if self._is_due(path := self.path(f"{name}.json")):
            filesystem.write_text(
                self.spark, path, json.dumps(build_value(), default=str)
            )
        return self.read_document(name)

    def report(self, name: str, df: DataFrame) -> list[Row]:
        """Collect a bounded-size summary, write it to `reports/<name>.json` and log every row."""
        rows = df.collect()
        _log_records(
            name, self.document(f"reports/{name}", lambda: [r.asDict() for r in rows])
        )
        return rows

    def report_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report of any size to `reports/<name>.parquet`; log a preview and row count."""
        stored_df = self.table(f"reports/{name}", df)
        preview = [row.asDict() for row in stored_df.take(LOGGED_TABLE_ROWS)]
        _log_records(f"{name} ({len(preview)} of {stored_df.count():,} rows)", preview)
        return stored_df

    def inputs(self, folder: PathLike, tables: Cohort[Table]) -> Cohort[DataFrame]:
        """Read a cohort's tables, staging CSVs as Parquet in `inputs/` to parse them only once."""

        def load_input(table: Table) -> DataFrame:
            if filesystem.exists(self.spark, self.path(f"inputs/{table.name}.parquet")):
                return self.read_table(f"inputs/{table.name}")
            df = read_table(self.spark, folder, table)
            is_csv = locate_table(self.spark, folder, table).endswith(".csv")
            return self.table(f"inputs/{table.name}", df) if is_csv else df

        return Cohort(
            *run_concurrently(
                self.spark, *(partial(load_input, table) for table in tables)
            )
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.existing(f"{name}.parquet"))

    def read_document(self, name: str) -> Any:
        return json.loads(
            filesystem.read_text(self.spark, self.existing(f"{name}.json"))
        )

    def existing(self, name: str) -> str:
        """Return the path of an output, raising `MissingInputError` if it does not exist."""
        if not filesystem.exists(self.spark, path := self.path(name)):
            raise MissingInputError(f"The run in {self.root} has no {name}.")
        return path

    def _is_due(self, path: str) -> bool:
        return not (self._resuming and filesystem.exists(self.spark, path))


def _log_records(title: str, records: Sequence[dict]) -> None:
    log.info("%s:%s", title, "".join(f"\n  {record}" for record in records))
