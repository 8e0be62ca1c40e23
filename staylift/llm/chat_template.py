"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_RENDERED_TYPE = pa.struct({"formatted": pa.string(), "loss_spans": _SPANS_TYPE})
_PARSED_TYPE = pa.struct({"turns": _TURNS_TYPE, "loss_text": pa.string()})


@dataclass(frozen=True)
class Template:
    """A chat template: each turn is `opening`, role, `separator`, text, `closing` and a newline.

    Roles and texts are escaped by doubling each backslash and inserting one after the first
    character of any marker. This prevents turn injection, even if a tokenizer matches the markers.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        has_overlap = any(
            (offset or left != right)
            and (right.startswith(left[offset:]) or left.startswith(right, offset))
            for left, right in product(self._markers, repeat=2)
            for offset in range(len(left))
        )
        all_escapable = all(
            len(marker) > 1 and "\\" not in marker for marker in self._markers
        )
        if has_overlap or not all_escapable or len(set(self._markers)) < 3:
            raise ValueError(
                "Markers need two characters and no backslash, and must not overlap."
            )

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and its loss spans as code point offsets."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self._escape(role) + self.separator
            body = self._escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(f"{header}{body}{self.closing}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into the original (role, text) pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self._markers)), formatted, re.DOTALL
        )
        return [(unescape(role), unescape(text)) for role, text in turns]

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @cached_property
    def _replacements(self) -> dict[str, str]:
        return {"\\": "\\\\"} | {
            marker: f"{marker[0]}\\{marker[1:]}" for marker in self._markers
        }

    def _escape(self, text: str) -> str:
        for sequence, escaped in self._replacements.items():
            text = text.replace(sequence, escaped)
        return text


def unescape(text: str) -> str:
    """Undo a template's escaping."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_chats(chats_df: DataFrame, template: Template = Template()) -> DataFrame:
    """Replace `turns` with `formatted` and `loss_spans`, overwriting those columns if present.

    Each span has `start` and `stop` code point offsets and covers the text of one turn with a
    trained role, excluding markers. Null roles and texts are treated as empty strings. An empty
    `turns` array produces an empty string, and null `turns` produces nulls.
    """

    @arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render_udf(conversations: pa.Array) -> pa.Array:
        def render(turns: list[dict]) -> tuple:
            return template.render(
                (t["role"] or "", t["text"] or "") for t in turns if t
            )

        results = (
            render(turns.as_py()) if turns.is_valid else None for turns in conversations
        )
        return pa.array(results, _RENDERED_TYPE)

    return (
        chats_df.drop("formatted", "loss_spans")
        .withColumn("turns", render_udf("turns"))
        .select("*", "turns.*")
        .drop("turns")
    )


def parse_formatted_chat(
    formatted: Column, loss_spans: Column, template: Template = Template()
) -> Column:
    """Parse formatted text into `turns` and `loss_text`, the unescaped text of all loss spans."""

    @arrow_udf(from_arrow_type(_PARSED_TYPE))
    def parse_udf(texts: pa.Array, loss_masks: pa.Array) -> pa.Array:
        def parse(text: str, spans: list[dict] | None) -> tuple:
            span_texts = (
                unescape(text[span["start"] : span["stop"]]) for span in spans or ()
            )
            return template.parse(text), "".join(span_texts)

        pairs = (
            (text.as_py(), spans.as_py()) for text, spans in zip(texts, loss_masks)
        )
        results = (
            None if text is None else parse(text, spans) for text, spans in pairs
        )
        return pa.array(results, _PARSED_TYPE)

    return parse_udf(formatted, loss_spans)
