"""Normalise chat records with different layouts into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths. It maps to a `Layout`, which declares
the role and text fields for that type of record and is compiled into a Spark SQL expression.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, expr, lit

from staylift.frames import (
    broadcast_if_small,
    checkpointed,
    null_safe_join,
    prepare_lookup_table,
)
from staylift.functions.sql import exprs, literal, quote

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# By default, the JSON parser rejects strings longer than 20 million characters.
_UNLIMITED_STRING_OPTIONS = f"map('maxStringLen', '{2**31 - 1}')"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed `role` and text read from the dotted `path`.

    Non-empty text at `context` is appended after a blank line. An `optional` turn does not require
    `path` to exist and is omitted if its text is empty.
    """

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record_expr: str) -> str:
        paths = filter(None, (self.path, self.context))
        parts = ", ".join(
            f"nullif({_extract_json_field(record_expr, path)}, '')" for path in paths
        )
        turn = f"array(struct({literal(self.role)} AS role, concat_ws('\\n\\n', {parts}) AS text))"
        return f"filter({turn}, turn -> turn.text != '')" if self.optional else turn


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at `path`, read from the `role` and `text` fields.

    `roles` maps source role names to canonical ones; unmapped roles are unchanged. If `parts` is
    set, the text may also be an array of objects, whose fields of that name are concatenated.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    parts: str | None = None

    def required_paths(self) -> set[str]:
        fields = [
            self.role,
            self.text,
            *([f"{self.text}[].{self.parts}"] if self.parts else []),
        ]
        return {f"{self.path}[].{name}" for name in fields}

    def turns(self, record_expr: str) -> str:
        role = _extract_json_field("message", self.role)
        text = _extract_json_field("message", self.text)
        if self.roles:
            map_args = ", ".join(
                literal(name) for pair in self.roles.items() for name in pair
            )
            role = f"coalesce(try_element_at(map({map_args}), {role}), {role})"
        if self.parts:
            parts = _extract_json_field("message", self.text, "array<string>")
            text = f"array_join(transform({parts}, part -> {_extract_json_field('part', self.parts)}), ''), {text}"
        turn = f"struct(coalesce({role}, '') AS role, coalesce({text}, '') AS text)"
        return f"transform({_extract_json_field(record_expr, self.path, 'array<string>')}, message -> {turn})"


@dataclass(frozen=True)
class Layout:
    """A named record format, defined by an ordered sequence of turn sources."""

    name: str
    sources: Sequence[Turn | Messages]

    def required_paths(self) -> set[str]:
        return set().union(*(source.required_paths() for source in self.sources))

    def turns(self, record_expr: str) -> str:
        return (
            f"concat({', '.join(source.turns(record_expr) for source in self.sources)})"
        )


_SYSTEM = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout("messages", [_SYSTEM, Messages("messages", "role", "content")]),
    Layout(
        "message_parts",
        [_SYSTEM, Messages("messages", "role", "content", parts="text")],
    ),
    Layout(
        "speakers", [_SYSTEM, Messages("conversations", "from", "value", _ROLE_ALIASES)]
    ),
    Layout(
        "instruction_output",
        [
            _SYSTEM,
            Turn("user", "instruction", context="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM,
            Turn("user", "instruction", context="context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question_answer",
        [_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")],
    ),
)


def normalise_chat_records(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Replace the JSON `record` column with `fingerprint`, `layout` and `turns` columns.

    A layout matches if the record has all its required paths. The match with the most required
    paths is used, with ties broken by order in `layouts`. Null roles and texts become empty
    strings. Null, malformed and unmatched records are retained with null `layout` and `turns`;
    count them by `fingerprint` to identify missing layouts. Rows are processed independently,
    including duplicates. Other columns pass through unless they share a name with a new column.
    """
    when_clauses = " ".join(
        f"WHEN {literal(layout.name)} THEN {layout.turns('record')}"
        for layout in layouts
    )
    return (
        records_df.drop("fingerprint", "layout", "turns")
        .withColumn("turns", _detect_layout(col("record"), layouts))
        .select("*", "turns.*")
        .withColumn(
            "turns", expr(f"cast(CASE layout {when_clauses} END AS {_TURNS_SCHEMA})")
        )
        .drop("record")
    )


def group_turns_into_messages(
    turns_df: DataFrame, part_turns: int = 1024, task_turns: int = 20_000
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into `messages` arrays.

    To bound row size, conversations with more than `part_turns` turns are split into multiple rows
    with a zero-based `part` index. Concatenating the formatted parts in order gives the formatted
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicates are
    retained. Null roles and texts become empty strings, and rows with a null `conv_id` form one
    conversation.

    A conversation's parts are contiguous within one partition unless it exceeds `task_turns` turns,
    in which case it is distributed across tasks and its rows are flagged as `spread`.
    """
    df = turns_df.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS content"
    )
    turn_counts_df = df.groupBy("conv_id").count()
    skewed_keys_df = checkpointed(
        turn_counts_df.filter(f"count > {task_turns}").select("conv_id")
    )
    if not (num_skewed_keys := skewed_keys_df.count()):
        return _group_into_parts(_index_turns_in_one_task(df), part_turns, spread=False)
    skewed_keys_df = broadcast_if_small(skewed_keys_df, num_skewed_keys)
    regular_df, skewed_df = (
        null_safe_join(df, skewed_keys_df, ["conv_id"], how) for how in ("anti", "semi")
    )
    return _group_into_parts(
        _index_turns_in_one_task(regular_df), part_turns, spread=False
    ).union(
        _group_into_parts(_index_turns_distributed(skewed_df), part_turns, spread=True)
    )


def iter_field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """Yield every field path in parsed JSON, such as `messages[].role`, including duplicates."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield (path := f"{prefix}.{name}" if prefix else name)
            yield from iter_field_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{prefix}[]")


def _index_turns_in_one_task(turns_df: DataFrame) -> DataFrame:
    index_expr = "row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, content) - 1"
    return turns_df.withColumn("place", expr(index_expr))


def _index_turns_distributed(turns_df: DataFrame) -> DataFrame:
    """Add the turn index `place` using a distributed sort and per-partition row offsets."""
    sorted_df = checkpointed(
        turns_df.orderBy(
            "conv_id", asc_nulls_last("turn"), "role", "content"
        ).selectExpr(
            "*", "spark_partition_id() AS lane", "monotonically_increasing_id() AS row"
        )
    )
    preceding_turns_expr = (
        "sum(turns) OVER (PARTITION BY conv_id ORDER BY lane) - turns"
    )
    offsets_df = (
        sorted_df.groupBy("conv_id", "lane")
        .agg(*exprs("count(*) AS turns", "min(row) AS first"))
        .selectExpr("conv_id", "lane", f"{preceding_turns_expr} - first AS shift")
    )
    joined_df = null_safe_join(
        sorted_df, prepare_lookup_table(offsets_df), ["conv_id", "lane"]
    )
    return joined_df.withColumn("place", expr("row + shift"))


def _group_into_parts(
    indexed_df: DataFrame, part_turns: int, spread: bool
) -> DataFrame:
    message_expr = "struct(t.role AS role, t.content AS content)"
    sorted_turns_expr = "sort_array(collect_list(struct(place, role, content)))"
    return (
        indexed_df.groupBy("conv_id", expr(f"place DIV {part_turns}").alias("part"))
        .agg(expr(f"transform({sorted_turns_expr}, t -> {message_expr}) AS messages"))
        .sortWithinPartitions("conv_id", "part")
        .withColumn("spread", lit(spread))
    )


def _detect_layout(record: Column, layouts: Sequence[Layout]) -> Column:
    """Return a record's fingerprint and layout, caching matches by fingerprint in each batch."""
    requirements = [(layout.name, layout.required_paths()) for layout in layouts]
    requirements.sort(key=lambda requirement: -len(requirement[1]))

    @arrow_udf("struct<fingerprint: string, layout: string>")
    def detect_layout_udf(records: pa.Array) -> pa.Array:
        layout_cache, results = {}, []
        for text in records:
            try:
                paths = set(iter_field_paths(json.loads(text.as_py() or "")))
            except (ValueError, RecursionError):
                results.append((None, None))
                continue
            fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (name for name, required in requirements if required <= paths), None
                )
            results.append((fingerprint, layout_cache[fingerprint]))
        return pa.array(
            results, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    return detect_layout_udf(record)


def _extract_json_field(json_expr: str, path: str, data_type: str = "string") -> str:
    """Build a SQL expression that extracts the value at a dotted JSON path.

    The value is null if it cannot be read as `data_type`. Objects are read as their JSON text.
    """
    field_names = list(map(quote, path.split(".")))
    schema = (
        "".join(f"struct<{name}: " for name in field_names)
        + data_type
        + ">" * len(field_names)
    )
    return ".".join(
        [
            f"from_json({json_expr}, {literal(schema)}, {_UNLIMITED_STRING_OPTIONS})",
            *field_names,
        ]
    )
