"""Integrity checks for member keys, and join key alignment between logs and members."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylift.errors import InputError
from staylift.frames import checkpointed, collect_bounded, union_all
from staylift.functions.sql import array_of, exprs, literal, inline_rows
from staylift.sources.tables import Cohort


class KeyShift(NamedTuple):
    """An offset to add to the log keys, and the resulting number of matched members per log."""

    delta: int
    app_overlap: int
    web_overlap: int
    claims_overlap: int

    @property
    def total_overlap(self) -> int:
        return self.app_overlap + self.web_overlap + self.claims_overlap


def rows_per_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `member_id`, including null, with one count column named after each table.

    A single aggregation avoids pairwise joins between the tables.
    """
    tagged_df = union_all(
        table.selectExpr("member_id", f"{index} AS source")
        for index, table in enumerate(tables.values())
    )
    return tagged_df.groupBy("member_id").agg(
        *exprs(
            *(
                f"count_if(source = {index}) AS {name}"
                for index, name in enumerate(tables)
            )
        )
    )


def key_coverage(members: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each log's distinct matched and orphan keys against the members table."""
    key_counts = rows_per_key({"members": members, **logs})
    stats = {
        name: {
            "n_members": "coalesce(sum(members), 0)",
            "log_keys": f"count(member_id) FILTER (WHERE {name} > 0)",
            "matched_members": f"count(member_id) FILTER (WHERE {name} > 0 AND members > 0)",
            "orphan_keys": f"count(member_id) FILTER (WHERE {name} > 0 AND members = 0)",
        }
        for name in logs
    }
    return _unpivot_table_stats(key_counts, stats)


def key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct, null and duplicate keys per member table, and keys shared by all tables.

    `duplicate_keys` is the row count minus distinct keys, so it includes rows with a null key.
    """
    in_all_tables = " AND ".join(f"{name} > 0" for name in tables)
    stats = {}
    for name in tables:
        rows = f"coalesce(sum({name}), 0)"
        unique = f"count(member_id) FILTER (WHERE {name} > 0)"
        stats[name] = {
            "n_rows": rows,
            "unique_keys": unique,
            "missing_keys": f"coalesce(sum({name}) FILTER (WHERE member_id IS NULL), 0)",
            "duplicate_keys": f"{rows} - {unique}",
            "shared_keys": f"count(member_id) FILTER (WHERE {in_all_tables})",
        }
    return _unpivot_table_stats(rows_per_key(tables), stats)


def candidate_shifts(cohort: Cohort[DataFrame]) -> list[KeyShift]:
    """Return candidate offsets for aligning log keys with member keys, best first.

    Candidates are zero and the offsets that map 1, or a log's minimum or maximum key, to the
    minimum member key. They are sorted by descending total overlap, then by ascending delta.
    """
    logs = list(cohort.logs)
    key_counts = checkpointed(
        rows_per_key(cohort._asdict()).filter("member_id IS NOT NULL")
    )
    min_member_id, *log_bounds = key_counts.selectExpr(
        "min(member_id) FILTER (WHERE members > 0)",
        *(
            f"{agg}(member_id) FILTER (WHERE {log} > 0)"
            for log in logs
            for agg in ("min", "max")
        ),
    ).collect()[0]
    if min_member_id is None:
        raise InputError("There are no members with a usable key to score.")
    bounds = {bound for bound in log_bounds if bound is not None}
    deltas = {0} | {min_member_id - bound for bound in (bounds | {1} if bounds else ())}

    shifted_df = (
        key_counts.filter(" OR ".join(f"{log} > 0" for log in logs))
        .selectExpr(
            "*",
            f"explode({array_of(f'{delta}L' for delta in sorted(deltas))}) AS delta",
        )
        .selectExpr("member_id + delta AS member_id", "delta", *logs)
    )
    matches = (
        shifted_df.join(
            key_counts.filter("members > 0").select("member_id"), "member_id"
        )
        .groupBy("delta")
        .agg(*exprs(*(f"count_if({log} > 0)" for log in logs)))
    )
    by_delta = {
        row.delta: KeyShift(*row)
        for row in collect_bounded(matches, len(deltas), "shifts")
    }
    if not by_delta:
        raise InputError("No shift of the logs' keys makes any of them match a member.")
    shifts = [by_delta.get(delta, KeyShift(delta, 0, 0, 0)) for delta in deltas]
    return sorted(shifts, key=lambda shift: (-shift.total_overlap, shift.delta))


def shift_log_keys(cohort: Cohort[DataFrame], delta: int) -> Cohort[DataFrame]:
    """Return the cohort with `delta` added to `member_id` in its three logs."""
    shifted_key = expr(f"member_id + {delta}L")
    logs = {
        name: log.withColumn("member_id", shifted_key)
        for name, log in cohort.logs.items()
    }
    return cohort._replace(**logs)


def _unpivot_table_stats(
    key_counts: DataFrame, stats: Mapping[str, dict[str, str]]
) -> DataFrame:
    return key_counts.selectExpr(
        inline_rows(
            {"table_name": literal(name), **values} for name, values in stats.items()
        )
    )
