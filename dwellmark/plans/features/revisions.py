"""Incrementally update the stored rate features when the statistics office revises its figures."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.operators.joins import attach
from dwellmark.plans.features.market import (
    RATE_FEATURES,
    deal_rate_features,
    rates_by_month,
)
from dwellmark.sources.feeds import mortgage_rates
from dwellmark.sources.outputs import VERSION, VersionedTable
from dwellmark.sources.schemas import SALE_KEY_COLUMNS, TABLES
from dwellmark.sources.tables import read_table
from dwellmark.staging import resolve_output_dir, stage

FEATURE_COLUMNS = {
    "is_test": "int",
    "row_id": "bigint",
    "contract_ym": "int",
} | dict.fromkeys(RATE_FEATURES, "double")


@dataclass(frozen=True)
class RateStore:
    """Versioned tables for the rate series and the per-sale rate features, both upserted by month.

    A merge commits the series last, with the features' version, so the series version marks the last completed merge.
    """

    series: VersionedTable
    features: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, store_dir: str) -> RateStore:
        """Open the store in ``store_dir``, which may be empty."""
        return cls(
            VersionedTable(
                spark,
                f"{store_dir}/loan_rates",
                TABLES["loan_rates"],
                key=["rate_month"],
            ),
            VersionedTable(
                spark,
                f"{store_dir}/deal_rate_features",
                FEATURE_COLUMNS,
                key=["contract_ym"],
            ),
        )

    def merge(self, release_df: DataFrame) -> None:
        """Upsert a release's non-null rates, and rewrite sales only for the months whose features change."""
        current_df = self.series.read().drop(VERSION)
        updates = stage(release_df.dropna().subtract(current_df))
        if not updates.rows:
            return
        merged_df = attach(
            current_df, updates, ["rate_month"], how="left_anti"
        ).unionByName(updates.frame)
        spark = release_df.sparkSession
        old_rates, new_rates = run_concurrently(
            spark,
            partial(rates_by_month, current_df),
            partial(rates_by_month, merged_df),
        )
        # The months are few enough to collect, and a literal list lets predicate pushdown skip row groups.
        changed_months = [
            row.contract_ym
            for row in new_rates.frame.subtract(old_rates.frame).collect()
        ]
        affected_df = self.features.read().where(
            F.col("contract_ym").isin(changed_months)
        )
        features_sql = ", ".join(RATE_FEATURES)
        stored_df = affected_df.selectExpr(
            *SALE_KEY_COLUMNS, "contract_ym", f"array({features_sql}) AS stored"
        )
        refreshed_df = attach(stored_df, new_rates, ["contract_ym"])
        # Commit the features first: if the job fails between commits, the series still shows the release as unmerged.
        self.features.commit(refreshed_df.where(f"stored <> array({features_sql})"))
        self.series.commit(updates.frame, self.features.latest_version())


def rate_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest rate release into the stored series, and update the stored features of the affected sales.

    The store in ``out_dir`` is initialised from the input tables on first use. Returns all stored features, with
    ``changed`` flagging the rows this merge updated. The merge is idempotent: repeating a release changes no rows.
    """
    store = RateStore.at(
        spark, resolve_output_dir(spark, out_dir, "rate_revision_merge")
    )
    run_concurrently(
        spark,
        lambda: store.series.commit(
            read_table(spark, data_dir, "loan_rates"), version=0
        ),
        lambda: store.features.commit(deal_rate_features(spark, data_dir), version=0),
    )
    previous_version = store.series.latest_version()
    store.merge(mortgage_rates(read_table(spark, data_dir, "stat_payloads")))
    return store.features.read().selectExpr(
        *SALE_KEY_COLUMNS, *RATE_FEATURES, f"{VERSION} > {previous_version} AS changed"
    )
