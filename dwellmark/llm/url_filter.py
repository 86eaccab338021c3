"""Filter URLs with explicit rules, falling back to per-host path templates learned from labelled pages.

The templates form a tree that is built one path segment at a time, for all hosts at once. Numbers and ids in a segment
are replaced with placeholders. Under each node, segments that are rare or have a junk rate similar to their siblings'
share the wildcard branch ``*``; the remaining outliers are merged into branches by junk rate. The next level is built
under the merged branches, so their subtrees merge too. The tree grows until no outlier segments remain. A template is
rejected if its smoothed junk rate is high.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column
from dwellmark.llm.rows import restore_columns, stash_columns
from dwellmark.llm.text import ascii_lower, null_to_empty
from dwellmark.operators.joins import attach
from dwellmark.staging import StagedTable, stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# Page-specific parts of a segment: long hexadecimal ids or UUIDs, then any other number.
_PLACEHOLDERS = {r"[0-9a-fA-F][0-9a-fA-F-]{15,}+": "{id}", r"[0-9]++": "{n}"}
_NODE_KEY = ("host", "template")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching on the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning the template tree."""

    # Segments with fewer labelled URLs than this under a node are treated as wildcards.
    fewest_labels: int = 5
    # Minimum two-proportion z-score for a segment's junk rate to differ significantly from its siblings'.
    significant_z: float = 3.0
    # Number of equal-width junk rate bins. Outlier segments in the same bin are merged.
    rate_bands: int = 4
    # Pseudo-count of labels that shrinks a template's purity (its junk rate) toward the overall junk rate.
    smoothing: float = 2.0
    rejected_purity: float = 0.7


def url_parts(url: ColumnLike) -> dict[str, Column]:
    """Extract the ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


@dataclass(frozen=True)
class TemplateTree:
    """Segment-to-``branch`` lookup tables for the levels with non-wildcard branches, plus the complete templates."""

    levels: Mapping[int, StagedTable]
    templates: StagedTable

    @classmethod
    def learn(
        cls,
        pages: DataFrame,
        is_junk: ColumnLike,
        config: TemplateTreeConfig = TemplateTreeConfig(),
    ) -> TemplateTree:
        """Learn the tree from every ``url`` with a non-null ``is_junk`` label. Duplicate rows each count.

        URLs are pre-aggregated by normalised path, and no step collects all of a host's pages in one place.
        """
        host, path = url_parts("url").values()
        parsed = pages.select(
            host.alias("host"), _split_path(path), as_column(is_junk).alias("is_junk")
        )
        agg_exprs = F.count("*").alias("labels"), F.count_if("is_junk").alias("junk")
        label_counts = (
            parsed.where("is_junk IS NOT NULL")
            .groupBy("host", "segments")
            .agg(*agg_exprs)
        )
        path_stats = stage(label_counts, junk_rate=F.expr("sum(junk) / sum(labels)"))
        paths = _init_templates(path_stats.frame)
        levels = {}
        while (outliers := _find_outlier_segments(paths, config)).rows:
            level = outliers.metrics["first_level"]
            levels[level] = _assign_branch_names(
                outliers.frame.where(F.col("level") == level).drop("level")
            )
            paths = stage(_extend_templates(paths, level, levels[level])).frame

        totals = _sum_label_counts(_finalize_templates(paths), _NODE_KEY)
        prior_junk = config.smoothing * (path_stats.metrics["junk_rate"] or 0.0)
        purity = (F.col("junk") + prior_junk) / (F.col("labels") + config.smoothing)
        scored = totals.withColumns(
            {"purity": purity, "rejected": purity >= config.rejected_purity}
        )
        return cls(levels, stage(scored))

    def match(self, urls: DataFrame) -> DataFrame:
        """Add the ``template`` for each ``host`` and ``path``, plus ``purity`` and ``rejected`` if it has labels."""
        paths = _init_templates(urls.select("*", _split_path("path")))
        for level, branches in self.levels.items():
            paths = _extend_templates(paths, level, branches)
        return attach(
            _finalize_templates(paths),
            self.templates.select(*_NODE_KEY, "purity", "rejected"),
            _NODE_KEY,
        )


def evaluate_urls(
    pages: DataFrame, tree: TemplateTree, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` columns for each ``url``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a URL is blocked only if its
    template is rejected, so unknown hosts and templates are allowed. Null and malformed URLs are treated as having an
    empty host, and paths are never truncated. Existing columns with the output names are overwritten. All rows are
    preserved, including duplicates, and empty input gives an empty result.
    """
    matched = tree.match(stash_columns(pages, **url_parts("url")))
    dotted_host = F.concat(F.lit("."), "host")
    rule_verdicts = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            _verdict_struct(host + path, F.lit(verdict)),
        )
        for verdict, host, path in sorted(
            map(UrlRule._make, rules), key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    template_verdict = _verdict_struct(
        None, F.when(F.col("rejected"), "block").otherwise("allow")
    )
    evaluated = matched.withColumn(
        "ruling", F.coalesce(*rule_verdicts, template_verdict)
    ).select("*", "ruling.*")
    return restore_columns(
        evaluated, pages, "host", "path", "rule", "verdict", "template", "purity"
    )


def _verdict_struct(rule: str | None, verdict: Column) -> Column:
    return F.struct(F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))


def _split_path(path: ColumnLike) -> Column:
    for pattern, placeholder in _PLACEHOLDERS.items():
        path = F.regexp_replace(path, pattern, placeholder)
    return F.array_remove(F.split(path, "/"), "").alias("segments")


def _sum_label_counts(
    df: DataFrame, group_keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *[F.sum(name).alias(prefix + name) for name in ("labels", "junk")]
    )


def _find_outlier_segments(paths: DataFrame, config: TemplateTreeConfig) -> StagedTable:
    """Find each node's outlier segments, with their junk rate ``band``, at every remaining ``level``.

    Levels without outliers leave the nodes unchanged, so a single pass resolves all levels up to the first one with
    outliers. This avoids one pass per segment on very deep paths.
    """
    remaining = paths.selectExpr("*", "posexplode(segments) AS (level, segment)").where(
        "level >= depth"
    )
    node_key = [*_NODE_KEY, "level"]
    segment_counts = _sum_label_counts(remaining, [*node_key, "segment"])
    frequent = segment_counts.where(F.col("labels") >= config.fewest_labels)
    with_totals = attach(
        frequent,
        _sum_label_counts(segment_counts, node_key, prefix="all_"),
        node_key,
        "inner",
    )
    variance = "all_junk / all_labels * (1 - all_junk / all_labels) * (1 / labels - 1 / all_labels)"
    z_score = F.expr(
        f"try_divide(abs(junk / labels - all_junk / all_labels), sqrt({variance}))"
    )
    band = (
        f"least(junk * {config.rate_bands} DIV labels, {config.rate_bands - 1}) AS band"
    )
    outliers = with_totals.where(z_score >= config.significant_z).selectExpr(
        *node_key, "segment", band
    )
    return stage(outliers, first_level=F.min("level"))


def _assign_branch_names(outliers: DataFrame) -> StagedTable:
    """Assign a ``branch`` to each of a level's outliers. Multi-segment branches are named ``{first..last}``."""
    name_expr = "if(count(*) = 1, min(segment), concat('{', min(segment), '..', max(segment), '}')) AS branch"
    branch_names = outliers.groupBy(*_NODE_KEY, "band").agg(F.expr(name_expr))
    return stage(attach(outliers, branch_names, [*_NODE_KEY, "band"]).drop("band"))


def _init_templates(paths: DataFrame) -> DataFrame:
    """Add an empty ``template`` and a ``depth`` column that tracks how many levels it covers."""
    return paths.withColumns({"template": F.lit(""), "depth": F.lit(0)})


def _pad_with_wildcards(paths: DataFrame, level: Column) -> DataFrame:
    """Pad each template with wildcards up to ``level`` or the end of its path, whichever comes first."""
    num_wildcards = F.least(F.size("segments"), level) - F.col("depth")
    return paths.withColumn(
        "template", F.concat("template", F.repeat(F.lit("/*"), num_wildcards))
    )


def _extend_templates(paths: DataFrame, level: int, branches: StagedTable) -> DataFrame:
    """Append the branch for the segment at ``level`` to each template whose path is deep enough."""
    joined = attach(
        paths.withColumn("segment", F.get("segments", level)),
        branches,
        [*_NODE_KEY, "segment"],
    )
    suffix = F.when(
        F.isnotnull("segment"), F.concat(F.lit("/"), F.coalesce("branch", F.lit("*")))
    )
    updates = {
        "template": F.concat_ws("", "template", suffix),
        "depth": F.lit(level + 1),
    }
    return (
        _pad_with_wildcards(joined, F.lit(level))
        .withColumns(updates)
        .drop("segment", "branch")
    )


def _finalize_templates(paths: DataFrame) -> DataFrame:
    padded = _pad_with_wildcards(paths, F.size("segments")).drop("segments", "depth")
    return padded.withColumn("template", F.expr("if(template = '', '/', template)"))
