"""Canonicalize complex names, so that spelling variants do not split one complex's sales into separate groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.functions.addresses import compose_address
from dwellmark.functions.text import has_text, normalize_text
from dwellmark.operators.components import connected_components
from dwellmark.operators.joins import attach
from dwellmark.operators.similarity import edit_distance_join
from dwellmark.sources.tables import read_sales
from dwellmark.staging import stage

NAME_VARIANT_KEY = ("region", "lot", "name")
# Numbers and standalone Latin letters distinguish the phases and blocks of a development.
_DESIGNATOR_PATTERN = "[0-9]+|(?<![a-z])[a-z](?![a-z])"


def name_variants(sales: DataFrame, limit: int = 1, shortest: int = 5) -> DataFrame:
    """Return the ``sale_count``, canonical ``usual_name`` and ``kind`` for each distinct region, lot and name.

    Names on the same lot are clustered if they differ only in whitespace, case or Unicode form. Names within ``limit``
    edits are also clustered, transitively, if they have at least ``shortest`` code points and the same numbers and
    block letters. The canonical name comes from the row with the most sales, with ties broken by code-point order.
    ``kind`` is ``usual``, ``tidied`` or ``similar``. Sales with a blank lot or name are excluded.
    """
    name_counts = (
        sales.where(has_text("lot") & has_text("name"))
        .groupBy(*NAME_VARIANT_KEY)
        .agg(F.count("*").alias("sale_count"))
    )
    node = F.struct(
        normalize_text(compose_address("region", "lot")).alias("plot"),
        F.lower(normalize_text("name")).alias("form"),
    )
    variants = stage(name_counts.withColumn("node", node)).frame

    components = connected_components(_find_typo_pairs(variants, limit, shortest))
    with_component = attach(variants, components, ["node"], weight=F.lit(1))
    clustered = stage(
        with_component.withColumn("component", F.coalesce("component", "node"))
    ).frame
    most_frequent = F.expr("min(struct(-sale_count AS rarity, name, node)) AS usual")
    canonical_names = clustered.groupBy("component").agg(
        most_frequent, F.count("*").alias("spellings")
    )
    kind_expr = "CASE WHEN name = usual.name THEN 'usual' WHEN node = usual.node THEN 'tidied' ELSE 'similar' END AS kind"
    joined = attach(clustered, canonical_names, ["component"], weight="spellings")
    return joined.selectExpr(
        *NAME_VARIANT_KEY, "sale_count", "usual.name AS usual_name", kind_expr
    )


def with_canonical_names(sales: DataFrame) -> DataFrame:
    """Replace each sale's ``name`` with its canonical spelling, preserving all rows."""
    variants = name_variants(sales).where("kind <> 'usual'")
    replacements = variants.selectExpr(
        *NAME_VARIANT_KEY, "sale_count AS _sales", "usual_name AS _usual"
    )
    joined = attach(sales, replacements, NAME_VARIANT_KEY, weight="_sales")
    return joined.withColumn("name", F.coalesce("_usual", "name")).drop(
        "_sales", "_usual"
    )


def complex_name_variants(
    spark: SparkSession, data_dir: str, limit: int = 1, shortest: int = 5
) -> DataFrame:
    """Find the name variants of each complex on a lot, and its canonical name.

    Whitespace, case and Unicode form are ignored. Up to ``limit`` edits are allowed in names of at least ``shortest``
    code points, but numbers and block letters must match exactly.
    """
    return name_variants(read_sales(spark, data_dir), limit, shortest)


def _find_typo_pairs(variants: DataFrame, limit: int, shortest: int) -> DataFrame:
    """Return node pairs ``a``, ``b`` within ``limit`` edits. Most lots have one normalized name and need no index."""
    names = variants.select("node.*").where(F.length("form") >= shortest).distinct()
    multi_name_lots = (
        names.groupBy("plot").agg(F.count("*").alias("forms")).where("forms > 1")
    )
    candidates = attach(names, multi_name_lots, ["plot"], "left_semi", weight="forms")
    with_designators = candidates.withColumn(
        "marks", F.regexp_extract_all("form", F.lit(_DESIGNATOR_PATTERN), 0)
    )

    def build_node(name_column: str) -> Column:
        return F.struct("plot", F.col(name_column).alias("form"))

    pairs = edit_distance_join(
        with_designators, with_designators, "form", limit, by=["plot", "marks"]
    ).where("form < match")
    return pairs.select(build_node("form").alias("a"), build_node("match").alias("b"))
