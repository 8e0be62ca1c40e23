"""Cache training members as a DataFrame of NumPy blocks, and aggregate over those blocks.

Members are hash-partitioned into blocks of bounded size and sorted within each block, so blocks are
deterministic regardless of input partitioning or task retries. Blocks are only the unit of work:
the trainers aggregate over all members.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing
from functools import reduce
from itertools import groupby
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from staylift.errors import InputError
from staylift.frames import run_concurrently
from staylift.functions.sql import array_of
from staylift.models.data import FitSpec, TrainingData, design_matrix

# Target number of feature values per block (32 MB), regardless of the total member count.
BLOCK_VALUES = 4_000_000

# Up to this many partial sums per key are collected directly, which saves a stage.
_FEW_PARTS = 8

# Maximum partial sums per key that one task reduces; more require additional stages.
FAN_IN = 128

# Maximum shards per model that one task processes and aggregates before the shuffle.
_PIECES_PER_BUNDLE = 64

_ARROW_SCHEMA = pa.schema(
    {"key": pa.list_(pa.int32()), "block": pa.int32(), "payload": pa.binary()}
)
_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)
_CODEC = "lz4"

# A block's named arrays. Blocks from `cache_member_blocks` have `index`, `design`, `arm`, `draw` (a
# hash of each member's key) and `where`, which maps each SQL condition of the fits to a mask.
Block = SimpleNamespace
Key = tuple[int, ...]
Sums = dict[Key, np.ndarray]
_Record = tuple[Key, int, Any]


class Blocks:
    """Cached blocks. If an executor is lost, Spark recomputes them from the stored rows."""

    def __init__(self, df: DataFrame, num_blocks: int) -> None:
        self._frame = df.persist()
        self.count = num_blocks
        self.cores = df.sparkSession.sparkContext.defaultParallelism

    def total(
        self,
        map_fn: Callable[[Block], Iterable[tuple[Key, np.ndarray]]],
        finalise_fn: Callable[[Key, np.ndarray], np.ndarray] | None = None,
    ) -> Sums:
        """Apply `map_fn` to each block and sum the resulting arrays by key, in one pass.

        `finalise_fn` runs on the executors to shrink a large sum before it is collected.
        """

        def compute_partial_sums(records: Iterator[_Record]) -> Iterator[_Record]:
            for (_, index), bundle in groupby(records, lambda record: record[:2]):
                totals: Sums = {}
                for key, values in (
                    pair for _, _, block in bundle for pair in map_fn(block)
                ):
                    totals[key] = (
                        _add_float64(totals[key], values) if key in totals else values
                    )
                yield from ((key, index, values) for key, values in totals.items())

        def finalise_sums(records: Iterator[_Record]) -> Iterator[_Record]:
            for key, group, values in _sum_records_by_key(records, fan_in):
                yield key, group, finalise_fn(key, values)

        fan_in, parts = FAN_IN, self.count
        if parts == 1:
            # Each task has complete sums, so there is nothing to shuffle.
            aggregate_fn = (
                (lambda records: finalise_sums(compute_partial_sums(records)))
                if finalise_fn
                else compute_partial_sums
            )
            collected = _deserialise_records(
                _map_records(self._frame, aggregate_fn).toArrow()
            )
            return {key: values for key, _, values in collected}
        sums_df = _map_records(self._frame, compute_partial_sums)
        while parts > (fan_in if finalise_fn else min(fan_in, _FEW_PARTS)):
            sums_df = _map_records(
                self._gather(sums_df, parts),
                lambda rows: _sum_records_by_key(rows, fan_in),
            )
            parts = math.ceil(parts / fan_in)
        if finalise_fn:
            sums_df = _map_records(self._gather(sums_df, parts), finalise_sums)
        sorted_records = sorted(
            _deserialise_records(sums_df.toArrow()), key=lambda record: record[:2]
        )
        if finalise_fn or parts < self.count:
            # Waiting for garbage collection would let shuffle files accumulate on disk across passes.
            sums_df.rdd.cleanShuffleDependencies()
        return {
            key: values
            for key, _, values in _sum_records_by_key(sorted_records, fan_in)
        }

    def derive(
        self,
        shard_fn: Callable[[Block], Iterable[Block]],
        per_block: int,
        merge_fn: Callable[[Iterable[Block]], Iterable[Block]] | None = None,
        min_bundles: int = 1,
    ) -> AbstractContextManager[Blocks]:
        """Cache the shards, such as one per model, that `shard_fn` derives from each block.

        Shards are repartitioned so that a task gets one model's shards from many blocks, rather than
        many models' shards from one block. The task pre-aggregates them, so shuffle size scales with
        the number of tasks instead of blocks. Each model has at least `min_bundles` such bundles,
        and `merge_fn` can merge the shards within a bundle.

        The original blocks are unpersisted once the shards are cached.
        """

        def shard_blocks(records: Iterator[_Record]) -> Iterator[_Record]:
            for _, index, block in records:
                for shard_index, shard in enumerate(shard_fn(block)):
                    yield (shard_index,), index, shard

        def merge_shards(records: Iterator[_Record]) -> Iterator[_Record]:
            for (key, index), bundle in groupby(records, lambda record: record[:2]):
                yield from (
                    (key, index, merged)
                    for merged in merge_fn(shard for _, _, shard in bundle)
                )

        cores_per_model = min(self.count, self.cores // per_block)
        num_bundles = max(
            min_bundles, cores_per_model, math.ceil(self.count / _PIECES_PER_BUNDLE)
        )
        num_waves = math.ceil(
            self.count * per_block / (_PIECES_PER_BUNDLE * self.cores)
        )
        num_partitions = min(
            num_bundles * per_block,
            max(2 * num_waves, min(4, num_bundles)) * self.cores,
        )
        shards_df = (
            _map_records(self._frame, shard_blocks)
            .selectExpr("*", f"block % {num_bundles} AS bundle")
            .repartitionById(
                num_partitions,
                expr(f"(key[0] * {num_bundles} + bundle) % {num_partitions}"),
            )
            .sortWithinPartitions("key", "bundle", "block")
            .selectExpr("key", "bundle AS block", "payload")
        )
        derived = Blocks(
            _map_records(shards_df, merge_shards) if merge_fn else shards_df,
            num_bundles,
        )
        try:
            derived._frame.count()
        except BaseException:
            derived.close()
            raise
        self.close()
        return closing(derived)

    def update(self, transform_fn: Callable[[Block], Block]) -> None:
        """Replace each cached block with the result of applying `transform_fn` to it."""

        def transform_blocks(records: Iterator[_Record]) -> Iterator[_Record]:
            return ((key, index, transform_fn(block)) for key, index, block in records)

        previous_df, self._frame = (
            self._frame,
            _map_records(self._frame, transform_blocks).persist(),
        )
        try:
            self._frame.count()
        finally:
            previous_df.unpersist()

    def close(self) -> None:
        self._frame.unpersist()

    def _gather(self, sums_df: DataFrame, parts: int) -> DataFrame:
        """Co-locate each key's partial sums in groups of `FAN_IN`, sorted by block."""
        num_partitions = max(self.cores, parts // _FEW_PARTS)
        # Adjacent keys have similarly sized sums, so round-robin causes less skew than hashing.
        partition_expr = f"aggregate(key, 1009 * (block DIV {FAN_IN}), (place, part) -> 5 * place + part)"
        partitioned_df = sums_df.repartitionById(
            num_partitions, expr(f"int({partition_expr} % {num_partitions})")
        )
        return partitioned_df.sortWithinPartitions("key", "block")


def cache_member_blocks(
    data: TrainingData, fits: Sequence[FitSpec], members_per_block: int | None = None
) -> AbstractContextManager[Blocks]:
    """Partition the training members into blocks, cached for the duration of a `with` statement.

    Each block has about `members_per_block` members, by default enough for `BLOCK_VALUES` values.
    """
    conditions = list(
        dict.fromkeys(condition for fit in fits for condition in fit.conditions)
    )
    num_blocks = _block_count(data, members_per_block)

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            members = pa.Table.from_batches(batches)
            index = members.column("block")[0].as_py()
            masks = (
                pc.list_flatten(members.column("masks"))
                .to_numpy()
                .reshape(-1, len(conditions))
            )
            block = Block(
                index=index,
                design=design_matrix(members),
                arm=members.column("outreach").to_numpy(),
                draw=members.column("draw").to_numpy().view(np.uint64),
                where=dict(zip(conditions, masks.T.copy())),
            )
            yield _serialise_records([((), index, block)])

    blocks_df = (
        data.rows.selectExpr(
            f"int(pmod(xxhash64(bigint(member_id)), {num_blocks})) AS block",
            "xxhash64('draw', bigint(member_id)) AS draw",
            "member_id",
            "outreach",
            "design",
            f"{array_of(f'({condition}) IS TRUE' for condition in conditions)} AS masks",
        )
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions("member_id")
        .mapInArrow(build_block, _SCHEMA)
    )
    return closing(Blocks(blocks_df, num_blocks))


def run_trainers(data: TrainingData, *trainers: Callable[[], Any]) -> list[Any]:
    """Run independent trainers that each cache their own copy of the members.

    They run concurrently unless there are more blocks than cores. On larger cohorts, concurrency
    gains little and multiplies memory usage, so they run sequentially.
    """
    spark = data.rows.sparkSession
    if _block_count(data) > spark.sparkContext.defaultParallelism:
        return [trainer() for trainer in trainers]
    return run_concurrently(spark, *trainers)


def compute_class_sizes(
    blocks: Blocks, fits: Sequence[FitSpec], need_both: bool = True
) -> list[np.ndarray]:
    """Count the negative and positive training members of each fit.

    Raises `InputError` if a fit has no members, or has only one class when `need_both` is set.
    """

    def count_labels(block: Block) -> Iterator[tuple[Key, np.ndarray]]:
        for fit_index, fit in enumerate(fits):
            labels = block.where[fit.positive][block.where[fit.train]]
            yield (fit_index,), np.bincount(labels, minlength=2)

    totals = blocks.total(count_labels)
    class_sizes = [
        totals.get((fit_index,), np.zeros(2)) for fit_index in range(len(fits))
    ]
    for fit, counts in zip(fits, class_sizes):
        if not counts.any():
            raise InputError(f"Cannot fit {fit.name}: it has no training members.")
        if need_both and not counts.all():
            raise InputError(
                f"Cannot fit {fit.name}: its training members are all of one class."
            )
    return class_sizes


def _block_count(data: TrainingData, members_per_block: int | None = None) -> int:
    block_size = members_per_block or BLOCK_VALUES / max(
        1, len(data.space.column_features)
    )
    return max(1, math.ceil(data.rows.count() / block_size))


def _map_records(
    df: DataFrame, transform_fn: Callable[[Iterator[_Record]], Iterator[_Record]]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in transform_fn(
            record for batch in batches for record in _deserialise_records(batch)
        ):
            buffer.append(record)
            buffer_size += getattr(record[2], "size", BLOCK_VALUES)
            if buffer_size >= BLOCK_VALUES // 16:
                yield _serialise_records(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield _serialise_records(buffer)

    return df.mapInArrow(map_batches, _SCHEMA)


def _sum_records_by_key(records: Iterable[_Record], fan_in: int) -> Iterator[_Record]:
    """Sum sorted records in double precision, by key and by group of `fan_in` blocks."""
    for (key, group), partials in groupby(
        records, lambda record: (record[0], record[1] // fan_in)
    ):
        yield key, group, reduce(_add_float64, (values for _, _, values in partials))


def _add_float64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.add(left, right, dtype=np.result_type(left, right, np.float64))


def _serialise_records(records: Sequence[_Record]) -> pa.RecordBatch:
    keys, block_ids, values = zip(*records)
    return pa.record_batch(
        [keys, block_ids, list(map(_serialise_value, values))], schema=_ARROW_SCHEMA
    )


def _serialise_value(value: Any) -> bytes:
    """Pickle and compress a value. Compression matters because Spark caches the bytes as is and
    copies them several times in each task that reads them."""
    buffer = pa.BufferOutputStream()
    with pa.CompressedOutputStream(buffer, _CODEC) as stream:
        stream.write(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    return buffer.getvalue().to_pybytes()


def _deserialise_records(rows: pa.Table | pa.RecordBatch) -> Iterator[_Record]:
    keys, block_ids, payloads = rows.columns
    for key, block_id, payload in zip(
        keys.to_pylist(), block_ids.to_pylist(), payloads
    ):
        stream = pa.CompressedInputStream(pa.BufferReader(payload.as_buffer()), _CODEC)
        yield tuple(key), block_id, pickle.load(stream)
