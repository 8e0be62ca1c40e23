"""Incrementally refresh per-member claim features as batches of claims arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylift import filesystem
from staylift.features.claims import (
    CLAIM_DEDUP_KEYS,
    deduplicate_claims,
    lookback_columns,
    with_claim_features,
)
from staylift.filesystem import PathLike
from staylift.frames import (
    checkpointed,
    null_safe_join,
    prepare_lookup_table,
    create_small_df,
)
from staylift.functions.sql import literal
from staylift.settings import DEFAULTS, Settings
from staylift.sources.tables import TRAINING
from staylift.sources.versioned import AppendTable, KeyedTable


class ClaimFeatureTable:
    """Claim features for the given members, backed by an append-only ledger of distinct claims.

    A merge appends the batch's new claims to the ledger, then recomputes features for the affected
    members. Both steps are idempotent, so it is safe to replay a batch or retry an interrupted
    merge. Concurrent writers are not supported.
    """

    def __init__(
        self, members: DataFrame, folder: PathLike, settings: Settings = DEFAULTS
    ) -> None:
        spark = members.sparkSession
        empty_claims = create_small_df(spark, [], TRAINING.claims.schema)
        self._members = members.select("member_id")
        self._settings = settings.features
        self._ledger = AppendTable(
            spark, filesystem.join(folder, "ledger"), empty_claims.schema
        )
        schema = self._features_of(self._members, empty_claims).schema
        self._features = KeyedTable(
            spark, filesystem.join(folder, "features"), schema, keys=["member_id"]
        )

    def merge(self, batch_df: DataFrame) -> None:
        self.record(batch_df)
        self.refresh()

    def record(self, batch_df: DataFrame) -> None:
        """Deduplicate the batch and append claims that are not already in the ledger."""
        claims = checkpointed(
            deduplicate_claims(batch_df).filter("member_id IS NOT NULL")
        )
        min_date, max_date = claims.selectExpr(
            "string(min(diagnosis_date))", "string(max(diagnosis_date))"
        ).collect()[0]
        # Only ledger rows with a null date or in the batch's date range can match. Parquet
        # predicate pushdown lets Spark skip the rest.
        date_filter = "diagnosis_date IS NULL"
        if min_date is not None:
            bounds = (
                f"cast({literal(bound)} AS timestamp_ntz)"
                for bound in (min_date, max_date)
            )
            date_filter += f" OR diagnosis_date BETWEEN {' AND '.join(bounds)}"
        new_claims = null_safe_join(
            claims, self._ledger.read().filter(date_filter), CLAIM_DEDUP_KEYS, "anti"
        )
        self._ledger.append(new_claims, max(self._ledger.versions(), default=0) + 1)

    def refresh(self) -> None:
        """Apply pending ledger versions, recomputing new members and members with new claims."""
        last_applied = self._features.last_version()
        pending = [
            version
            for version in self._ledger.versions()
            if version > (last_applied or 0)
        ]
        if not pending:
            return
        members = self._members
        claims = self._ledger.read()
        if last_applied is not None:
            new_members = members.join(self.read(), "member_id", "anti")
            claimants = self._ledger.read(pending).select("member_id")
            affected_members = prepare_lookup_table(
                claimants.union(new_members).distinct()
            )
            members = members.join(affected_members, "member_id", "semi")
            claims = claims.join(affected_members, "member_id", "semi")
        self._features.upsert(self._features_of(members, claims), pending[-1])

    def read(self) -> DataFrame:
        return self._features.read()

    def _features_of(self, members: DataFrame, claims: DataFrame) -> DataFrame:
        lookbacks = lookback_columns(self._settings)
        return with_claim_features(members, claims, self._settings).selectExpr(
            "member_id",
            "total_claims",
            "unique_icd_count",
            "first_claim_date",
            "last_claim_date",
            min(lookbacks, key=lookbacks.get),
            "comorbidity_score",
        )
