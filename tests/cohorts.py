"""Small test datasets. All members, visits, diagnoses and malformed values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from staylift.sources.tables import PREDICTIONS, SCORING, TRAINING

_TABLES_BY_NAME = {table.name: table for table in (*TRAINING, *SCORING, PREDICTIONS)}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_BOUNDARY_DATES = [
    "2025-07-01",
    "2025-07-05",
    "2025-07-08",
    "2025-07-16",
    "2025-06-16",
    "2024-07-16",
]
_OTHER_TIMESTAMPS = [
    "2025-07-03 06:00",
    "2025-07-03 22:00",
    "2025-07-17 12:00",
    "2025-03-09 02:30",
]
TIMESTAMPS = [None, datetime(1969, 12, 31, 23, 59)] + [
    datetime.fromisoformat(text) + timedelta(microseconds=offset)
    for text in _BOUNDARY_DATES + _OTHER_TIMESTAMPS
    for offset in (-1, 0, 1)
]
TITLES = [
    *(
        None,
        "",
        " ",
        "Sleep well",
        "SLEEP WELL",
        " Sleep\u00a0\twell! ",
        "Sunday brunch",
    ),
    *(
        "Diète",
        'A "healthy", cheap\\ meal\r\nplan\n',
        "Stress and insomnia",
        "夜",
        "\uffe5",
        "🥗",
    ),
]
URLS = [
    *(
        None,
        "",
        "/",
        "//",
        "https://U:p@Example.test:80/a//b/?x=/1#f",
        "example.test/a/b",
    ),
    *(
        "HTTP://EXAMPLE.test",
        "http://example.test?q=//x",
        "mailto:a/b",
        "1x://host/p",
        "#a/b",
    ),
    *("///a b/🥗/", " http://example.test/a\nb"),
]
CODES = [
    None,
    "",
    ".",
    "E11.9",
    "E119",
    "e11.9",
    " I10",
    "I10",
    "I1.0",
    "Z71.3",
    "M54.5",
    "K2",
]
TIERS = [None, "NA", "basic", "Basic", "sénior", "it's \\ odd", "all"]
BAD_KEYS = [
    None,
    "",
    " ",
    "abc",
    "NaN",
    "7,000",
    "1e3",
    "12.",
    ".5",
    "3\n",
    "\t3",
    "٣",
    "9" * 19,
]
TIMESTAMP_STRINGS = [
    *("2025-07-02", " 2025-07-09 23:59:59 ", "2025-07-16T00:00:00"),
    *("2024-02-29", "2025-03-09 02:30:00"),
    *(
        None,
        "",
        "2025-02-30",
        "2025-07-02 24:00:00",
        "2025-07-02 10:00:60",
        "2025-07-02 10:00",
    ),
    *("2025-7-2", "2025", "2025-07-02T10:00:00Z", "2025-07-02 10:00:00.5"),
    *("0000-01-01", "2025-07-02\n"),
]
FIRST_MEMBER_ID = 5_000_000_000


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    types = _TABLES_BY_NAME[name].types
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in types.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema), path
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all nine tables with boundary values, nulls, bad data, duplicates and a hot key."""
    rng = random.Random(7)
    choice = rng.choice
    member_ids = [FIRST_MEMBER_ID + i for i in range(60)]
    training_keys = [None, -1, *member_ids[:50], *[member_ids[0]] * 25]
    key_formats = ("{}", " {} ", "+{}", "00{}", "{}.0", "{}.7")
    log_keys = [
        *BAD_KEYS,
        "0",
        "-1",
        "-0.5",
        *(choice(key_formats).format(n) for n in range(1, 30)),
    ]
    scoring_keys = [
        choice(key_formats).format(member_ids[-3] + n) for n in [*range(35), 0, 0, 4]
    ] + BAD_KEYS

    def make_events(*column_values: list) -> list[tuple]:
        rows = [tuple(map(choice, column_values)) for _ in range(220)]
        return rows + rows[:30]

    flags = (None, True, False)
    return {
        "churn_labels": [
            (
                member_id,
                choice(TIMESTAMPS),
                choice((0, 0, 1)),
                choice((0, 1)),
                choice(TIERS),
                choice(flags),
            )
            for member_id in member_ids
        ],
        "app_usage": [*make_events(training_keys, TIMESTAMPS), (member_ids[50], None)],
        "web_visits": [
            *make_events(training_keys, TIMESTAMPS, TITLES, URLS),
            (member_ids[50], None, None, None),
        ],
        "claims": [
            *make_events(training_keys, CODES, TIMESTAMPS),
            (member_ids[50], None, None),
        ],
        "scoring_members": [
            (key, choice(TIMESTAMP_STRINGS), choice([*TIERS, "new"]), choice(flags))
            for key in scoring_keys
        ],
        "scoring_app_usage": make_events(log_keys, TIMESTAMP_STRINGS),
        "scoring_web_visits": make_events(
            log_keys, TIMESTAMP_STRINGS, [*TITLES[:-1], "A new diet"], URLS
        ),
        "scoring_claims": make_events(log_keys, CODES, TIMESTAMP_STRINGS),
        "past_predictions": _make_edge_case_predictions(rng),
    }


def _make_edge_case_predictions(rng: random.Random) -> list[tuple]:
    def make_rows(
        k_features: int, model: str, num_members: int, sample_prob, arms=(0, 1)
    ) -> list[tuple]:
        return [
            (member_id, k_features, model, rng.choice((0, 1)), rng.choice(arms))
            + (
                rng.choice((0.0, 1.0, *[rng.random()] * 30)),
                sample_prob(),
                sample_prob(),
            )
            for member_id in rng.sample(range(-500, 500), num_members)
        ]

    return [
        *make_rows(20, "varied", 350, rng.random),
        *make_rows(20, "few values", 250, lambda: rng.choice((0.0, 0.25, 0.5, 1.0))),
        *make_rows(40, "all tied", 150, lambda: 0.5),
        *make_rows(40, "one arm", 90, rng.random, arms=(1,)),
        *make_rows(60, "varied", 3, rng.random),
        *make_rows(80, "varied", 1, rng.random),
    ]


def make_synthetic_members(num_members: int, seed: int = 0) -> pd.DataFrame:
    """Generate a feature table with confounding and a heterogeneous treatment effect.

    `risk` raises the probability of both churn and outreach. Outreach reduces churn more as
    `benefit` increases.
    """
    rng = np.random.default_rng(seed)
    risk, benefit, noise = rng.normal(size=(3, num_members))
    plan = rng.choice(["basic", "plus", None], num_members)
    outreach = rng.random(num_members) < 1 / (1 + np.exp(0.4 - risk))
    log_odds = (
        1.2 * risk - 0.6 + 0.8 * (plan == "plus") - outreach * (0.5 + 1.5 * benefit)
    )
    return pd.DataFrame(
        {
            "member_id": FIRST_MEMBER_ID + 3 * np.arange(num_members),
            "churn": (rng.random(num_members) < 1 / (1 + np.exp(-log_odds))).astype(
                "int32"
            ),
            "outreach": outreach.astype("int32"),
            "benefit": 1e6 + 50 * benefit,
            "constant": 0.1,
            "noise": noise,
            "risk": risk,
            "plan": plan,
        }
    )
