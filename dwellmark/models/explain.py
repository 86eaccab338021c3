"""Model explainability: permutation feature importance and per-prediction feature contributions."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dwellmark.functions.numbers import squared_error
from dwellmark.models.forest_paths import ForestPaths
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.operators.splits import draw
from dwellmark.sizing import task_count
from dwellmark.sources.tables import create_small_table
from dwellmark.staging import stage

# Approximate number of permuted variants scored per row, used to choose the task count.
VARIANTS_PER_ROW = 20


def with_permuted_values(
    df: DataFrame, column: str, repeats: int, seed: int
) -> DataFrame:
    """Return each row once per ``repeat``, with a randomly permuted value of ``column`` in ``donated``.

    Each row's value is used exactly once per repeat, which preserves the column's distribution. Rows are numbered
    once in random order, and each repeat applies a circular shift by a random offset.
    """
    staged = stage(df.withColumn("draw", draw("row_id", seed)))
    numbered_df = stage(
        with_row_numbers(staged, "place", order_by=["draw"]).drop("draw")
    ).frame
    offsets = F.lit(random.Random(seed).choices(range(max(staged.rows, 1)), k=repeats))
    source_df = numbered_df.select(
        "place",
        F.col(column).alias("donated"),
        F.posexplode(offsets).alias("number", "turn"),
    )
    shifted_df = source_df.selectExpr(
        f"(place + turn) % {staged.rows} + 1 AS place",
        "number + 1 AS repeat",
        "donated",
    )
    num_tasks = task_count(df.sparkSession, staged.rows * repeats * VARIANTS_PER_ROW)
    target_df = numbered_df.repartition(num_tasks, "place")
    return target_df.join(
        shifted_df.repartition(num_tasks, "place").hint("shuffle_merge"), "place"
    ).drop("place")


def permutation_error_increases(
    scored_df: DataFrame,
    model: Transformer | ForestPaths,
    label_col: str,
    repeats: int,
    seed: int,
) -> DataFrame:
    """Compute the increase in squared error (``total_rise``) per permuted feature ``index`` and ``repeat``.

    ``scored_df`` must contain ``row_id``, the model's ``inputs`` array, the label and the baseline ``squared_error``.
    All variants are scored in one pass, skipping those whose value is unchanged, as their prediction cannot change.
    Features with no changed rows are omitted. Pass a forest as :class:`ForestPaths` for much faster scoring, since that
    avoids building a vector per variant.
    """
    permuted_df = with_permuted_values(
        scored_df.select("row_id", "inputs", label_col, "squared_error"),
        "inputs",
        repeats,
        seed,
    )
    if isinstance(model, ForestPaths):
        input_df = permuted_df.select(
            "repeat", F.col(label_col).cast("double"), "inputs", "donated"
        )
        increases_df = input_df.mapInArrow(
            model.rises, "index int, repeat int, rise double"
        )
        return increases_df.groupBy("index", "repeat").agg(
            F.sum("rise").alias("total_rise")
        )
    variant_sql = "concat(slice(inputs, 1, index), array(value), slice(inputs, index + 2, size(inputs)))"
    variants_df = (
        permuted_df.selectExpr("*", "posexplode(donated) AS (index, value)")
        .where("value <> inputs[index]")
        .withColumn("features", array_to_vector(F.expr(variant_sql)))
    )
    error_increase = F.sum(
        squared_error(label_col, "prediction") - F.col("squared_error")
    ).alias("total_rise")
    return model.transform(variants_df).groupBy("index", "repeat").agg(error_increase)


def explain_forest(
    encoded_df: DataFrame,
    forest: RandomForestRegressionModel,
    model_path: str,
    features: Sequence[str],
) -> DataFrame:
    """Decompose the ``prediction`` for each ``row_id`` into a shared ``base`` and one ``<feature>_effect`` per feature.

    Each split on a decision path changes the mean label, and that change is attributed to the split's feature.
    Contributions depend only on the leaf, so they are computed once from the saved forest's nodes and joined to each
    row on tree and leaf index.
    """
    spark = encoded_df.sparkSession
    contribution_cols = ["base", *[f"{name}_effect" for name in features]]
    nodes_df = (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr("treeID AS tree", "nodeData.*")
        .drop("impurityStats")
    )
    schema = {"tree": "int", "leaf": "double"} | dict.fromkeys(
        contribution_cols, "double"
    )
    contributions_df = create_small_table(
        spark, list(_leaf_contributions(nodes_df.collect(), len(features))), schema
    )
    scored_df = forest.transform(
        encoded_df, {forest.predictionCol: "prediction", forest.leafCol: "leaves"}
    )
    leaves_df = scored_df.select(
        "row_id",
        "prediction",
        F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"),
    )
    # Decimal sums do not depend on tree order, so identical features produce identical contributions.
    means = [
        F.expr(f"double(sum(CAST({name} AS DECIMAL(24, 14)))) / count(*) AS {name}")
        for name in contribution_cols
    ]
    return (
        attach(leaves_df, contributions_df, ["tree", "leaf"])
        .groupBy("row_id", "prediction")
        .agg(*means)
    )


def _leaf_contributions(
    nodes: Sequence[Row], feature_count: int
) -> Iterator[tuple[float, ...]]:
    """Yield ``(tree, leaf, base, contributions...)`` rows. Relies on Spark numbering nodes and leaves in pre-order."""
    nodes_by_id = {(node.tree, node.id): node for node in nodes}
    contributions = {}
    for (tree, node_id), node in sorted(nodes_by_id.items()):
        if node_id == 0:
            base = node.prediction
            leaf_index = 0
            contributions = {0: [0.0] * feature_count}
        if node.leftChild < 0:
            yield (tree, float(leaf_index), base, *contributions[node_id])
            leaf_index += 1
            continue
        for child in (node.leftChild, node.rightChild):
            contributions[child] = list(contributions[node_id])
            contributions[child][node.split.featureIndex] += (
                nodes_by_id[tree, child].prediction - node.prediction
            )
