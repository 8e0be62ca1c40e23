"""Training data structures and helpers for scoring DataFrames with trained models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from staylift.features.model_input import FeatureSpace
from staylift.frames import checkpointed
from staylift.sources.tables import LABELS

# Rows that dense models process at a time, so that each chunk fits in the CPU cache.
CHUNK_ROWS = 512


@dataclass(frozen=True)
class TrainingData:
    """Labelled data with one row per member and the features in the array column `design`."""

    rows: DataFrame
    space: FeatureSpace

    @classmethod
    def of(cls, features_df: DataFrame) -> TrainingData:
        """Build from a materialized feature table with `member_id`, `churn` and `outreach`."""
        space = FeatureSpace.of(features_df)
        return cls(build_design_frame(features_df, space, "member_id", *LABELS), space)

    def with_rows(self, df: DataFrame) -> TrainingData:
        """Checkpoint derived rows (e.g. with folds added) and return a copy that uses them."""
        return replace(self, rows=checkpointed(df))

    def columns(self, features: Sequence[str] | None = None) -> tuple[int, ...]:
        """Return the `design` indices of the given features, or of all features by default."""
        selected = set(self.space.names if features is None else features)
        return tuple(
            i for i, name in enumerate(self.space.column_features) if name in selected
        )


class FitSpec(NamedTuple):
    """Specification of one model to train. Rows are selected by SQL conditions."""

    name: str
    columns: tuple[int, ...]
    positive: str
    train: str
    validate: str = "false"
    scale_by: str = "false"
    seed: int = 0

    @property
    def conditions(self) -> tuple[str, ...]:
        return (self.positive, self.train, self.validate, self.scale_by)


class Model(Protocol):
    """A trained model, small enough to be sent to every task."""

    @property
    def used_columns(self) -> set[int]:
        """The `design` indices that can affect a prediction."""

    def predict(self, design: np.ndarray) -> np.ndarray:
        """Return probabilities with one row per row of `design` and one column per output."""


class OutOfFoldModel(NamedTuple):
    """One model per fold, in fold order; each member is scored by the model that held them out."""

    fold_column: str
    models: Sequence[Model]


def build_design_frame(
    features_df: DataFrame, space: FeatureSpace, *keep_cols: str
) -> DataFrame:
    """Select `keep_cols` from a feature table and add `design` for the given feature space."""
    return space.align(features_df, *keep_cols).selectExpr(
        *keep_cols, f"{space.design_row()} AS design"
    )


def design_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the `design` column of an Arrow table or batch to a matrix."""
    values = pc.list_flatten(batch.column("design"))
    return values.to_numpy().reshape(
        batch.num_rows, len(values) // max(1, batch.num_rows)
    )


def split_into_chunks(array: np.ndarray) -> list[np.ndarray]:
    """Split an array into one or more chunks of at most `CHUNK_ROWS` rows."""
    return np.split(array, range(CHUNK_ROWS, len(array), CHUNK_ROWS))


def with_predictions(
    df: DataFrame,
    models: Mapping[tuple[str, ...], Model | OutOfFoldModel],
    keep_design: bool = False,
) -> DataFrame:
    """Add the outputs of several models in one pass. Each model's key names its output columns."""
    passthrough_fields = [
        field for field in df.schema if keep_design or field.name != "design"
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = design_matrix(batch)
            scored = batch.select(passthrough_cols)
            for output_cols, model in models.items():
                if isinstance(model, OutOfFoldModel):
                    folds = batch.column(model.fold_column).to_numpy()
                    predictions = np.empty((batch.num_rows, len(output_cols)))
                    for fold, fold_model in enumerate(model.models, start=1):
                        predictions[folds == fold] = fold_model.predict(
                            design[folds == fold]
                        )
                else:
                    predictions = model.predict(design)
                for name, values in zip(output_cols, predictions.T, strict=True):
                    scored = scored.append_column(name, pa.array(values))
            yield scored

    output_fields = [
        StructField(name, DoubleType())
        for output_cols in models
        for name in output_cols
    ]
    return df.mapInArrow(score_batches, StructType(passthrough_fields + output_fields))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities. The lower bound prevents overflow even in float32."""
    return 1 / (1 + np.exp(-np.maximum(margins, -80)))


def log_losses(margins: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Compute the per-row log-loss from log-odds and a mask of positive labels."""
    return np.logaddexp(0, np.where(positive, -margins, margins))
