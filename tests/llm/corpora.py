"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from staylift.frames import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row node root identity document draw bucket position ids length piece start value format "
    "found plain fingerprint component_id payload digest size content copies width rank toxic"
).split()

_SYLLABLES = "ba ke li mo nu pa re si to vu ga he".split()


def make_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty and very long texts, duplicate ids and duplicate rows."""
    rng = random.Random(1)
    duplicate_row = (-5, make_random_text(rng, 40))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, "Ünïcode ÉTÉ 中文 😀 no\x00break <|endoftext|> it's"),
        duplicate_row,
        duplicate_row,
        (-5, make_random_text(rng, 30)),
        (None, make_random_text(rng, 20)),
        (None, None),
        (-6, make_random_text(rng, 110_000)),
        (-7, "x" * 20_000),
        (2**62, "two words"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add an unorderable map column for each name in CONFLICTING_COLUMNS not already present."""
    placeholder = create_map(lit("a"), lit(1))
    return df.withColumns(
        {name: placeholder for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def find_component_min_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """For each index, return the smallest non-null id in its connected component, or None."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                for index in (merged := components[i] | components[j]):
                    components[index] = merged
    return [
        min((ids[n] for n in component if ids[n] is not None), default=None)
        for component in components
    ]
