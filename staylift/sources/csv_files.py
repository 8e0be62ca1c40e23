"""Read and write CSV files with headers, in the RFC 4180 dialect of spreadsheets and pandas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from staylift.functions.sql import quote

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Session config key. Set it to "false" only if no value in any input contains a line break.
LINE_BREAKS_SETTING = "spark.staylift.csv.lineBreaks"

# Cap the rows per output file, since a file with string columns is read back by a single task.
ROWS_PER_FILE = 250_000


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    infer_others: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, applying `column_types` by column name.

    Columns may be in any order. Undeclared columns are read as strings unless `infer_others` is
    set, which costs an extra pass for schema inference. The job fails if a value does not match
    its declared type or if headers differ between files.

    Multiline parsing makes files with string columns unsplittable. Supply such tables as multiple
    files or, if no value contains a line break, pass `multi_line=False` or set
    `LINE_BREAKS_SETTING` to "false".
    """
    multi_line = (
        multi_line and spark.conf.get(LINE_BREAKS_SETTING, "true").lower() != "false"
    )
    options = {**_CSV_OPTIONS, "multiLine": multi_line}
    header = spark.read.options(**options).csv(path).columns
    if not header:
        return spark.range(0).select()
    fallback_types = dict.fromkeys(header, "string")
    if infer_others and not set(header) <= set(column_types):
        fallback_types = dict(
            spark.read.options(**options, inferSchema=True).csv(path).dtypes
        )
    resolved_types = {
        name: column_types.get(name, fallback_types[name]) for name in header
    }
    options["multiLine"] = multi_line and "string" in resolved_types.values()
    schema = ", ".join(
        f"{quote(name)} {dtype}" for name, dtype in resolved_types.items()
    )
    return spark.read.options(**options, enforceSchema=False, mode="FAILFAST").csv(
        path, schema
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV files whose values round-trip through `read_csv`."""
    has_strings = any(
        dtype == "string" and name not in partition_by for name, dtype in df.dtypes
    )
    df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        quoteAll=has_strings,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)
