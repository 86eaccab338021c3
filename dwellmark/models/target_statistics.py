"""Target encoding by each category's historical mean label (ordered target statistics; Prokhorenkova et al., 2018).

A plain category mean leaks each row's own label. For a rare category the mean is almost the label itself, so the model
overfits to it. Here each row is encoded from strictly earlier periods only, as it will be at inference time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellmark.functions.columns import ident, sql_literal
from dwellmark.operators.joins import attach
from dwellmark.sources import files
from dwellmark.staging import stage

# Decimal sums do not depend on row order, so reruns produce bit-identical features.
EXACT_LABEL_TYPE = "decimal(28, 13)"
# Sentinel column name for the global statistics over all rows.
_OVERALL = ""


@dataclass(frozen=True)
class TargetStatistics:
    """A target encoder. ``sums`` holds ``rows`` and ``label_sum`` per ``column_name``, ``category`` and ``period``.

    Each category mean is smoothed with ``prior_weight`` pseudo-rows at the global mean of the same earlier periods.
    Null categories are treated as the empty string. The period column should have low cardinality, such as months.
    """

    sums: DataFrame
    categories: Sequence[str]
    period: str
    prior_weight: float = 1.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cat_cols: Sequence[str],
        period_col: str,
        prior_weight: float = 1.0,
    ) -> TargetStatistics:
        """Sum ``label`` for all categorical columns in one aggregation, skipping rows with a null label or period."""
        if prior_weight < 0:
            raise ValueError("The prior cannot have a negative weight")
        valid = df.dropna(subset=["label", ident(period_col)]).withColumn(
            "label", F.col("label").cast(EXACT_LABEL_TYPE)
        )
        grouped = _explode_categories(valid, cat_cols, period_col, "label").groupBy(
            "column_name", "category", "period"
        )
        sums = stage(
            grouped.agg(F.count("*").alias("rows"), F.sum("label").alias("label_sum"))
        )
        return cls(sums.frame, list(cat_cols), period_col, prior_weight)

    def revised(self, df: DataFrame, start_period: int) -> TargetStatistics:
        """Return statistics with periods from ``start_period`` on recomputed from ``df``. Earlier rows are not read.

        Those periods are overwritten, so the update is idempotent and reflects late-arriving and deleted records.
        """
        recomputed = self.fit(
            df.where(F.col(ident(self.period)) >= start_period),
            self.categories,
            self.period,
        )
        return replace(
            self,
            sums=self.sums.where(F.col("period") < start_period).unionByName(
                recomputed.sums
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prior`` (the mean label of earlier periods), plus ``<name>_count`` and ``<name>_mean`` per column.

        Rows are encoded independently and need no label. The prior and means are null if there is no earlier history.
        """
        history_df = self._past_of(df)
        prior_df = history_df.where(F.col("column_name") == _OVERALL).selectExpr(
            "struct(period) AS _period",
            "_asking",
            "try_divide(past_sum, past_rows) AS prior",
        )
        # Null periods compare equal inside a struct, so the joins do not need to be null-safe.
        keyed = df.withColumn(
            "_period", F.struct(F.col(ident(self.period)).alias("period"))
        )
        encoded = attach(keyed, prior_df, ["_period"], weight="_asking").drop("_asking")
        for name in self.categories:
            count = ident(f"{name}_count")
            category_stats_df = history_df.where(
                F.col("column_name") == name
            ).selectExpr(
                "category AS _category",
                "struct(period) AS _period",
                "_asking",
                f"past_rows AS {count}",
                "past_sum AS _sum",
            )
            keyed = encoded.withColumn("_category", F.expr(as_category(name)))
            joined = attach(
                keyed,
                category_stats_df,
                ["_category", "_period"],
                weight="_asking",
                wide=True,
            )
            smoothed = F.try_divide(
                F.col("_sum") + self.prior_weight * F.col("prior"),
                F.col(count) + self.prior_weight,
            )
            encoded = joined.withColumn(
                f"{name}_mean", F.coalesce(smoothed, "prior")
            ).drop("_asking", "_sum")
        return encoded.drop("_category", "_period")

    def save(self, directory: str) -> None:
        """Save the statistics to a directory."""
        self.sums.write.parquet(f"{directory}/target_sums")
        settings = {name: value for name, value in vars(self).items() if name != "sums"}
        files.write_record(
            self.sums.sparkSession, f"{directory}/target_statistics.json", settings
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> TargetStatistics:
        """Load saved statistics from a directory."""
        settings = files.read_record(spark, f"{directory}/target_statistics.json")
        return cls(spark.read.parquet(f"{directory}/target_sums"), **settings)

    def _past_of(self, df: DataFrame) -> DataFrame:
        """Return ``past_rows`` and ``past_sum`` over earlier periods for each category and period in ``df``.

        ``_asking`` counts the input rows. Each window partition has one row per period, regardless of category size.
        """
        group_cols = "column_name", "category", "period"
        keys_df = _explode_categories(df, self.categories, self.period).withColumn(
            "_asking", F.lit(1)
        )
        agg_exprs = [
            F.sum(name).alias(name) for name in ("_asking", "rows", "label_sum")
        ]
        merged = (
            keys_df.unionByName(self.sums, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(*agg_exprs)
        )
        window = (
            Window.partitionBy(*group_cols[:2])
            .orderBy("period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        past_rows = F.coalesce(F.sum("rows").over(window), F.lit(0)).alias("past_rows")
        past_sum = F.coalesce(
            F.sum("label_sum").over(window).cast("double"), F.lit(0.0)
        ).alias("past_sum")
        return stage(
            merged.select(*group_cols, "_asking", past_rows, past_sum).where(
                "_asking > 0"
            )
        ).frame


def as_category(name: str) -> str:
    """Return SQL that casts a column to string and replaces nulls with the empty string."""
    return f"coalesce(string({ident(name)}), '')"


def _explode_categories(
    df: DataFrame, cat_cols: Sequence[str], period_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one row per categorical column, plus one for the global statistics."""
    exprs = {_OVERALL: "''"} | {name: as_category(name) for name in cat_cols}
    structs = ", ".join(
        f"struct({sql_literal(name)} AS column_name, {expr} AS category)"
        for name, expr in exprs.items()
    )
    return df.selectExpr(
        f"inline(array({structs}))", f"{ident(period_col)} AS period", *passthrough_cols
    )
