"""Input table schemas, and helpers to locate, validate and clean the tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from staylift import filesystem
from staylift.errors import InputError, MissingInputError
from staylift.filesystem import PathLike
from staylift.frames import run_concurrently
from staylift.functions.parsing import parse_key, parse_time
from staylift.functions.sql import quote
from staylift.sources.csv_files import read_csv

T = TypeVar("T")

# Maps column names commonly found in exports to their canonical names.
COLUMN_ALIASES = {"timestamp": "event_ts"}


@dataclass(frozen=True)
class Table:
    """Schema definition for an input table. Columns not listed in `types` are passed through."""

    name: str
    types: Mapping[str, str]
    time_column: str | None = None
    optional: tuple[str, ...] = ()
    other_names: tuple[str, ...] = ()
    formats: tuple[str, ...] = field(default=("parquet", "csv"), compare=False)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def as_text(self, name: str, *aliases: str) -> Table:
        """Return a copy without label columns and with the key and timestamp typed as strings."""
        types = {
            column: "string" if column in ("member_id", self.time_column) else dtype
            for column, dtype in self.types.items()
            if column not in LABELS
        }
        return Table(name, types, self.time_column, self.optional, aliases)


class Cohort(NamedTuple, Generic[T]):
    """Container with one value per cohort table: the member table and the three event logs."""

    members: T
    app: T
    web: T
    claims: T

    @property
    def logs(self) -> dict[str, T]:
        return {"app": self.app, "web": self.web, "claims": self.claims}


LABELS = ("churn", "outreach")

TRAINING = Cohort(
    members=Table(
        "churn_labels",
        {
            "member_id": "bigint",
            "signup_date": "timestamp_ntz",
            "churn": "int",
            "outreach": "int",
            "plan_tier": "string",
            "paperless": "boolean",
        },
        time_column="signup_date",
        optional=("plan_tier", "paperless"),
    ),
    app=Table(
        "app_usage", {"member_id": "bigint", "event_ts": "timestamp_ntz"}, "event_ts"
    ),
    web=Table(
        "web_visits",
        {
            "member_id": "bigint",
            "event_ts": "timestamp_ntz",
            "title": "string",
            "url": "string",
        },
        time_column="event_ts",
        optional=("url",),
    ),
    claims=Table(
        "claims",
        {
            "member_id": "bigint",
            "icd_code": "string",
            "diagnosis_date": "timestamp_ntz",
        },
        time_column="diagnosis_date",
    ),
)

SCORING = Cohort(
    members=TRAINING.members.as_text("scoring_members", "test_members"),
    app=TRAINING.app.as_text("scoring_app_usage", "test_app_usage"),
    web=TRAINING.web.as_text("scoring_web_visits", "test_web_visits"),
    claims=TRAINING.claims.as_text("scoring_claims", "test_claims"),
)

PREDICTIONS = Table(
    "past_predictions",
    {
        "member_id": "bigint",
        "k_features": "int",
        "model": "string",
        "churn": "int",
        "outreach": "int",
        "e_hat": "double",
        "p0": "double",
        "p1": "double",
    },
)


def csv_only(tables: Cohort[Table]) -> Cohort[Table]:
    """Restrict the table definitions to CSV, ignoring any Parquet data in the same directory."""
    return Cohort(*(replace(table, formats=("csv",)) for table in tables))


def locate_table(spark: SparkSession, folder: PathLike, table: Table) -> str:
    """Return the path of the table in `folder`, trying its `formats` in order."""
    names = [
        f"{name}.{extension}"
        for extension in table.formats
        for name in (table.name, *table.other_names)
    ]
    for name in names:
        if filesystem.exists(spark, path := filesystem.join(folder, name)):
            return path
    raise MissingInputError(
        f"Missing input {table.name}: {folder} has no {' or '.join(names)}."
    )


def table_signature(spark: SparkSession, folder: PathLike, table: Table) -> str:
    """Return a fingerprint that changes when any table file is added, removed or rewritten."""
    return filesystem.fingerprint_path(spark, locate_table(spark, folder, table))


def read_as_stored(spark: SparkSession, folder: PathLike, table: Table) -> DataFrame:
    """Read a table without checking required columns, so audits can tolerate schema mismatches."""
    path = locate_table(spark, folder, table)
    aliases = {
        alias: name for alias, name in COLUMN_ALIASES.items() if name in table.types
    }
    if path.endswith(".csv"):
        alias_types = {alias: table.types[name] for alias, name in aliases.items()}
        # Extra member columns become features, so infer their types to detect numeric ones.
        is_member_table = table in (TRAINING.members, SCORING.members)
        df = read_csv(
            spark, path, {**alias_types, **table.types}, infer_others=is_member_table
        )
    else:
        df = spark.read.parquet(path)
    source_columns = df.columns
    renames = {
        alias: name for alias, name in aliases.items() if name not in source_columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def read_table(spark: SparkSession, folder: PathLike, table: Table) -> DataFrame:
    """Read a table and cast it to its declared schema.

    Missing optional columns are filled with nulls. Missing required columns raise `InputError`.
    """
    df = read_as_stored(spark, folder, table)
    dtypes = dict(df.dtypes)
    missing = [
        name
        for name in table.types
        if name not in dtypes and name not in table.optional
    ]
    if missing:
        raise InputError(f"{table.name} has no column {', '.join(missing)}.")
    cast_exprs = (
        f"cast({name if name in dtypes else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in table.types.items()
    )
    return df.selectExpr(
        *cast_exprs, *(quote(name) for name in dtypes if name not in table.types)
    )


def parse_text_columns(raw: DataFrame, table: Table) -> DataFrame:
    """Parse a scoring table's key and timestamp strings. Unparseable values become null."""
    parsers = {"member_id": parse_key, table.time_column: parse_time}
    return raw.selectExpr(
        *(
            f"{parsers[name](name)} AS {name}" if name in parsers else quote(name)
            for name in raw.columns
        )
    )


def clean_table(raw: DataFrame, table: Table) -> DataFrame:
    """Parse a scoring table and drop rows with invalid keys. Invalid timestamps become null."""
    return parse_text_columns(raw, table).filter("member_id IS NOT NULL")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_table` drops."""
    return raw.filter(f"{parse_key('member_id')} IS NULL")


def read_clean_table(spark: SparkSession, folder: PathLike, table: Table) -> DataFrame:
    """Read and clean a scoring table."""
    return clean_table(read_table(spark, folder, table), table)


def read_cohort(
    spark: SparkSession, folder: PathLike, tables: Cohort[Table]
) -> Cohort[DataFrame]:
    """Read a cohort's four tables concurrently with `read_table`."""
    return Cohort(
        *run_concurrently(
            spark, *(partial(read_table, spark, folder, t) for t in tables)
        )
    )


def read_training(spark: SparkSession, folder: PathLike) -> Cohort[DataFrame]:
    """Read the labelled training cohort."""
    return read_cohort(spark, folder, TRAINING)


def read_scoring(spark: SparkSession, folder: PathLike) -> Cohort[DataFrame]:
    """Read and clean the scoring cohort. Event log keys may still be offset from member keys."""
    return Cohort(*map(clean_table, read_cohort(spark, folder, SCORING), SCORING))
