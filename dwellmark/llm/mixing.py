"""Mixing sources to target weights, with budgets counted in words and met exactly. Built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.llm.rows import (
    ROW_KEY,
    stashed_column_names,
    select_with_row_key,
    stash_with_row_key,
    restore_columns,
)
from dwellmark.llm.text import first_words, has_words, words
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_row_numbers, with_running_totals
from dwellmark.staging import StagedTable, stage


@dataclass(frozen=True)
class MixConfig:
    """The sources share ``volume`` times the corpus's words by weight, and none is read over ``most_epochs`` times.

    ``weights`` names each source's weight, and leaves out the sources that it does not name. As a plain sequence it is
    dealt out in turn to the sources in code-point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    most_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.most_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and no negative weight, volume or number of epochs"
            )


def plan_mix(documents: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Per document: its key, ``source``, ``size`` in words, ``source_size``, ``target`` and the words ``taken``.

    A source's budget is its target in whole words. As many full epochs are taken as fit. For the rest, the documents
    are range-sorted by a hash of their key and taken until the running total meets the budget, which cuts at most one
    document per source. Nothing depends on partitioning, so reruns agree.

    Null and empty texts have size 0 and nothing is taken of them. Null is a source like any other. Repeated rows each
    count, and stand side by side in the order. An empty table gives an empty result. Texts of any length are counted in
    full, and other columns, whatever their names, only tell rows apart.
    """
    sized = stage(
        select_with_row_key(
            documents, source=F.col("source"), size=F.size(words("text")).cast("bigint")
        )
    )
    sources = sized.frame.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = compute_source_targets(stage(sources, words=F.sum("source_size")), mix)

    shuffled = sized.select("*", _sampling_hash(mix))
    summed = with_running_totals(
        shuffled, ["size"], ["draw", *ROW_KEY], by=["source"], fine=True
    )
    budget = F.least(
        F.round("target"), F.floor(mix.most_epochs * F.col("source_size"))
    ).cast("bigint")
    budgeted = attach(
        summed,
        targets.withColumn("budget", budget),
        ["source"],
        null_safe=True,
        weight="documents",
    )
    in_last_epoch = (
        "least(size, greatest(budget % source_size - (running_size - size), 0))"
    )
    taken = f"if(size = 0, 0, budget DIV source_size * size + {in_last_epoch}) AS taken"
    return budgeted.selectExpr(
        *ROW_KEY, "source", "size", "source_size", "target", taken
    )


def compute_source_targets(sources: StagedTable, mix: MixConfig) -> DataFrame:
    """Add each source's ``weight`` and ``target``, resharing what a source cannot supply until none is above its limit.

    In the end every target is the smaller of its limit and one common level times its weight. Sources reach their
    limits in the order of limit over weight, so one pass of running totals gives the level for each number of sources
    that might be full. The true level is the highest of these.
    """
    limited = stage(
        _add_source_weights(sources, mix.weights).withColumn(
            "most", float(mix.most_epochs) * F.col("source_size")
        )
    )
    wanted = float(mix.volume) * (sources.metrics["words"] or 0)
    sharing = limited.where("weight > 0").select(
        "*", F.expr("most / weight AS full_at")
    )
    filling = with_running_totals(sharing, ["most", "weight"], ["full_at", "source"])
    levels = F.try_divide(
        wanted - F.expr("running_most - most"),
        F.expr("total_weight - running_weight + weight"),
    )
    level = filling.agg(F.max(levels)).first()[0] or 0.0
    return limited.frame.withColumn(
        "target", F.least("most", level * F.col("weight"))
    ).drop("most")


def mix_documents(documents: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Carry out :func:`plan_mix`: each document once per epoch that takes it whole, with all its columns.

    The one document per source in which the budget ends comes once more, cut after the words taken. Its ``n_chars``,
    if there is such a column, follows the cut. The plan is reduced to that one cut point per source, against which
    each document places itself, so the texts are joined to nothing that grows with them.
    """
    place = F.struct(_sampling_hash(mix), *ROW_KEY).alias("place")
    totals = (
        F.expr("min(taken DIV size) AS epochs"),
        F.expr("count(*) AS rows"),
        F.expr("sum(taken) AS taken"),
    )
    uses = (
        plan_mix(documents, mix)
        .where("size > 0")
        .groupBy("source", place, "size")
        .agg(*totals)
    )
    first_short = F.expr(
        "min(struct(epochs, place, size, rows, taken - rows * size * epochs AS words)) AS cut"
    )
    ends = stage(
        uses.groupBy("source").agg(first_short, F.sum("rows").alias("documents")),
        rows=F.max("cut.rows"),
    )

    rows = (
        stash_with_row_key(documents, source=F.col("source"), text=F.col("text"))
        .where(has_words("text"))
        .select("*", place)
    )
    placed = attach(rows, ends, ["source"], null_safe=True, weight="documents")
    last_words = "if(place = cut.place AND cut.rows = 1, cut.words, 0) AS words"
    chosen = placed.selectExpr(
        "*", "cut.epochs + int(place < cut.place) AS epochs", last_words
    )
    if (ends.metrics["rows"] or 0) > 1:
        # Equal rows cannot tell which of them the budget ends in, so one takes the last epoch's words for all.
        at_the_cut = placed.where("place = cut.place AND cut.rows > 1").dropDuplicates(
            list(ROW_KEY)
        )
        chosen = chosen.union(at_the_cut.selectExpr("*", "0", "cut.words"))
    shares = chosen.selectExpr(
        "*",
        "epochs + words DIV cut.size AS whole_copies",
        "words % cut.size AS cut_words",
    )
    taken = shares.where("whole_copies + cut_words > 0")
    copies = taken.withColumn(
        "copy", F.expr("explode(sequence(1, whole_copies + int(cut_words > 0)))")
    )
    cut_text = F.when(
        F.expr("copy > whole_copies"), first_words("text", F.col("cut_words"))
    )
    cut = {"text": cut_text, "n_chars": F.length(cut_text)}
    changed = {
        alias: F.coalesce(cut[name], alias)
        for alias, name in stashed_column_names(documents).items()
        if name in cut
    }
    return restore_columns(copies.withColumns(changed), documents)


def _sampling_hash(mix: MixConfig) -> Column:
    return F.xxhash64(F.lit(mix.seed), *ROW_KEY).alias("draw")


def _add_source_weights(
    sources: StagedTable, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.frame.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    ranked = with_row_numbers(
        sources.select("*", F.isnull("source").alias("unnamed")),
        "rank",
        ["unnamed", "source"],
    )
    turn = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), turn)
    ).drop("unnamed", "rank")
