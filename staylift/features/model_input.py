"""Convert a feature table to model input: non-null numeric and categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType, StringType

from staylift.frames import collect_bounded
from staylift.functions.sql import array_of, exprs, literal, quote, inline_rows
from staylift.settings import MISSING_CATEGORY
from staylift.sources.tables import LABELS


@dataclass(frozen=True)
class FeatureSpace:
    """The features of a training table and the categories seen in its string columns.

    Every DataFrame is encoded the same way: true becomes 1; false, null, NaN and missing numeric
    columns become 0; null strings and missing string columns become the category `NA`; other
    columns are ignored.
    """

    numeric: Sequence[str]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, df: DataFrame) -> FeatureSpace:
        """Infer features from all numeric, boolean and string columns except the key and labels."""
        dtypes = {
            f.name: f.dataType
            for f in df.schema
            if f.name not in ("member_id", *LABELS)
        }
        numeric_cols = [
            n
            for n, dtype in dtypes.items()
            if isinstance(dtype, NumericType | BooleanType)
        ]
        string_cols = [
            name for name, dtype in dtypes.items() if isinstance(dtype, StringType)
        ]
        return cls(sorted(numeric_cols), collect_categories(df, sorted(string_cols)))

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categories]

    @property
    def column_features(self) -> list[str]:
        """The source feature name for each element of `design_row`."""
        one_hot_features = (
            name for name, levels in self.categories.items() for _ in levels
        )
        return [*self.numeric, *one_hot_features]

    def restrict(self, names: Sequence[str]) -> FeatureSpace:
        """Return a feature space containing only the named features."""
        return FeatureSpace(
            [name for name in self.numeric if name in names],
            {name: levels for name, levels in self.categories.items() if name in names},
        )

    def mismatch(self, df: DataFrame) -> dict[str, list[str]]:
        """Return the features `missing` from `df` and its `extra` columns."""
        expected = set(self.names)
        actual = set(df.columns)
        return {
            "missing": sorted(expected - actual),
            "extra": sorted(actual - expected),
        }

    def align(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select `passthrough_cols` followed by this space's features; missing features are null."""
        existing_cols = set(df.columns)
        dtypes = dict.fromkeys(self.numeric, "double") | dict.fromkeys(
            self.categories, "string"
        )
        return df.selectExpr(
            *map(quote, passthrough_cols),
            *(
                (
                    quote(name)
                    if name in existing_cols
                    else f"{dtype}(NULL) AS {quote(name)}"
                )
                for name, dtype in dtypes.items()
            ),
        )

    def numeric_row(self) -> str:
        """Return SQL that assembles an aligned DataFrame's numeric features into one array."""
        cast_exprs = (f"try_cast({quote(name)} AS double)" for name in self.numeric)
        imputed_exprs = (f"nanvl(coalesce({sql}, 0D), 0D)" for sql in cast_exprs)
        return array_of(imputed_exprs, "double")

    def design_row(self) -> str:
        """Return SQL for `numeric_row` followed by the one-hot encoded categorical features."""
        one_hot_exprs = (
            indicators(category(name), levels)
            for name, levels in self.categories.items()
        )
        return f"concat({', '.join([self.numeric_row(), *one_hot_exprs])})"


def category(column: str) -> str:
    """Return SQL that casts a column to string and replaces null with `MISSING_CATEGORY`."""
    return f"coalesce(string({quote(column)}), {literal(MISSING_CATEGORY)})"


def indicators(value_expr: str, levels: Sequence[str]) -> str:
    """Return SQL that one-hot encodes a value over `levels`; unseen categories are all zeros."""
    # Slice a fixed array with a single 1; position 0 (not found) selects the zeros after it.
    zeros = f"array_repeat(0, {len(levels)})"
    position = (
        f"int(array_position({array_of(map(literal, levels), 'string')}, {value_expr}))"
    )
    return f"slice(concat({zeros}, array(1), {zeros}), {len(levels) + 2} - {position}, {len(levels)})"


def collect_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect the distinct categories of each string column, in code point order.

    Each category becomes a model column, so drop free-text columns beforehand.
    """
    if not columns:
        return {}
    unpivot_expr = inline_rows(
        {"feature": literal(name), "category": category(name)} for name in columns
    )
    rows = df.selectExpr(unpivot_expr).distinct().collect()
    return {
        name: sorted(row.category for row in rows if row.feature == name)
        for name in columns
    }


def build_model_input(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Select the key, any labels, the categorical features and the `numeric_values` array."""
    passthrough_cols = [name for name in ("member_id", *LABELS) if name in df.columns]
    return space.align(df, *passthrough_cols).selectExpr(
        *passthrough_cols,
        *(f"{category(name)} AS {quote(name)}" for name in space.categories),
        f"{space.numeric_row()} AS numeric_values",
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises `numeric_values` using the training mean and population standard deviation."""

    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, space: FeatureSpace) -> Scaler:
        """Compute each feature's mean and scale. Constant features get a scale of 1."""
        stats_df = aggregate_by_position(
            df,
            "if(min(value) = max(value), min(value), avg(value)) AS mean",
            "if(min(value) = max(value), 1D, stddev_pop(value)) AS scale",
        )
        stats_rows = sorted(
            collect_bounded(stats_df, len(space.numeric), "numeric features")
        )
        return cls([row.mean for row in stats_rows], [row.scale for row in stats_rows])

    def transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = (
            f"(numeric_values[{position}] - {literal(mean)}) / {literal(scale)}"
            for position, (mean, scale) in enumerate(zip(self.means, self.scales))
        )
        return df.withColumn("numeric_values", expr(array_of(scaled_exprs, "double")))


def aggregate_by_position(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Explode `numeric_values` and aggregate `value` for each array `position`."""
    exploded = df.selectExpr("posexplode(numeric_values) AS (position, value)")
    return exploded.groupBy("position").agg(*exprs(*agg_exprs))
