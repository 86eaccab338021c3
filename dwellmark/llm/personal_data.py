"""PII detection and redaction using weak supervision. Text is processed with built-in Spark functions only.

High-recall patterns generate candidate spans. Regex, gazetteer and context labelers vote on each, and one aggregation
counts the combinations of votes and features over the whole corpus. From those counts, expectation-maximisation
estimates each labeler's reliability per PII kind and fits a classifier. The classifier is a column expression, so
inference needs no shuffle and also works on streams.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.errors import InputError
from dwellmark.functions.columns import ColumnLike, as_column, alias_columns
from dwellmark.llm.arrays import exclusive_scan, let
from dwellmark.llm.personal_kinds import (
    NON_PII_CUES,
    NON_PII_SUFFIXES,
    PII_KINDS,
    LINKING_WORDS,
    PiiKind,
    any_of,
)
from dwellmark.llm.text import null_to_empty
from dwellmark.llm.weak_supervision import (
    ABSTAIN,
    AGAINST,
    FOR,
    VOTES,
    LabelModelPriors,
    VoteClassifier,
)
from dwellmark.sources import files

# Window size for the context labelers, in code points on either side of a span.
CONTEXT_CHARS = 48
# Common placeholder and dummy values.
_PLACEHOLDER_PATTERN = (
    r"(?i)([0-9x])(?:[ .-]?\1){6}|1[ .-]?2[ .-]?3[ .-]?4[ .-]?5[ .-]?6[ .-]?7|your[_-]"
)
_SEPARATOR_PATTERN = r"[^\p{L}0-9]{0,4}"


def _build_cue_pattern(words: str) -> str:
    """Build a regex for text that ends in one of ``words``, optionally followed by linking words and punctuation."""
    return (
        rf"(?iu)(?<!\p{{L}}){any_of(words)}(?:{_SEPARATOR_PATTERN}{any_of(LINKING_WORDS)}){{0,3}}{_SEPARATOR_PATTERN}\z"
        if words
        else "(?!)"
    )


def _vote(negative: Column, positive: Column | None = None) -> Column:
    negative_vote = F.when(negative, AGAINST)
    return (
        negative_vote if positive is None else negative_vote.when(positive, FOR)
    ).otherwise(ABSTAIN)


def _select_by_kind(
    span: Column, kinds: Sequence[PiiKind], build_expr: Callable[[PiiKind], Column]
) -> Column:
    return F.coalesce(
        *[
            F.when(span["kind"] == kind_index, build_expr(kind))
            for kind_index, kind in enumerate(kinds)
        ]
    )


def _format_vote(span: Column, kinds: Sequence[PiiKind]) -> Column:
    return let(
        _select_by_kind(span, kinds, lambda kind: kind.is_well_formed(span["value"])),
        lambda valid: _vote(~valid, valid),
    )


def _placeholder_vote(span: Column, kinds: Sequence[PiiKind]) -> Column:
    return _vote(span["value"].rlike(_PLACEHOLDER_PATTERN))


def _gazetteer_vote(span: Column, kinds: Sequence[PiiKind]) -> Column:
    return _select_by_kind(
        span,
        kinds,
        lambda kind: _vote(*map(span["value"].rlike, (kind.public, kind.personal))),
    )


def _cue_vote(span: Column, kinds: Sequence[PiiKind]) -> Column:
    has_kind_cue = _select_by_kind(
        span, kinds, lambda kind: span["before"].rlike(_build_cue_pattern(kind.cues))
    )
    return _vote(span["before"].rlike(_build_cue_pattern(NON_PII_CUES)), has_kind_cue)


def _suffix_vote(span: Column, kinds: Sequence[PiiKind]) -> Column:
    return _vote(
        span["after"].rlike(rf"(?i)\A,? ?{any_of(NON_PII_SUFFIXES)}(?!\p{{L}})")
    )


LABELERS = {
    "form": _format_vote,
    "filler": _placeholder_vote,
    "gazetteer": _gazetteer_vote,
    "cue": _cue_vote,
    "sequel": _suffix_vote,
}
# Categorical features used alongside the votes, as (span field, patterns). The first matching pattern sets the level.
SPAN_FEATURES = {
    "length": ("value", (r"\A.{32}", r"\A.{18}", r"\A.{11}")),
    "characters": ("value", (r"\A[0-9]++\z", r"\A\P{L}++\z", r"\A[^0-9]++\z")),
    "lead": ("before", (r"[:=] ?[\"']?\z", r"(?:\A|\n|[.!?] )\z", r" \z")),
}
_FEATURE_CARDINALITIES = [len(patterns) + 1 for _, patterns in SPAN_FEATURES.values()]
# Names of the classifier inputs, in weight order.
_EVIDENCE_NAMES = [
    *LABELERS,
    *[
        f"{name}/{levels}"
        for name, levels in zip(SPAN_FEATURES, _FEATURE_CARDINALITIES)
    ],
]


@dataclass(frozen=True)
class SpanModel:
    """A PII detection model with one candidate span classifier per kind."""

    kinds: Sequence[PiiKind]
    classifiers: Sequence[VoteClassifier]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        kinds: Sequence[PiiKind] = PII_KINDS,
        priors: LabelModelPriors = LabelModelPriors(),
    ) -> SpanModel:
        """Fit the model on all candidate spans in ``text``, including duplicate rows. Other columns are ignored.

        Only one count per combination of votes and features is shuffled and collected, at most 15,552 per kind. A kind
        with no candidates, as with empty input, keeps its prior reliabilities.
        """
        candidates = documents.select(F.inline(find_candidate_spans("text", kinds)))
        rows = [
            (kind, count, *codes)
            for kind, codes, count in candidates.groupBy("kind", "evidence")
            .count()
            .collect()
        ]
        table = np.array(sorted(rows), np.int64).reshape(
            -1, 2 + len(LABELERS) + len(SPAN_FEATURES)
        )
        classifiers = []
        for kind_index in range(len(kinds)):
            _, counts, votes, features = np.hsplit(
                table[table[:, 0] == kind_index], [1, 2, 2 + len(LABELERS)]
            )
            classifiers.append(
                VoteClassifier.fit(
                    votes, features, _FEATURE_CARDINALITIES, counts.ravel(), priors
                )
            )
        return cls(kinds, classifiers)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the fitted parameters to ``model_dir``, so that later batches and streams are scored consistently."""
        params = {
            kind.name: [
                classifier.rates.tolist(),
                classifier.trait_weights.tolist(),
                classifier.intercept,
            ]
            for kind, classifier in zip(self.kinds, self.classifiers)
        }
        files.write_record(
            spark,
            f"{model_dir}/span_model.json",
            {"evidence": _EVIDENCE_NAMES, "classifiers": params},
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, kinds: Sequence[PiiKind] = PII_KINDS
    ) -> SpanModel:
        """Read a stored model for some or all of its kinds. One learned with other labelers or traits is refused."""
        stored = files.read_record(spark, f"{model_dir}/span_model.json")
        if stored["evidence"] != _EVIDENCE_NAMES:
            raise InputError(
                f"The model in {model_dir} was learned with other labelers or traits"
            )
        if missing_kinds := [
            kind.name for kind in kinds if kind.name not in stored["classifiers"]
        ]:
            raise InputError(
                f"The model in {model_dir} has no classifier for {', '.join(missing_kinds)}"
            )
        params = [stored["classifiers"][kind.name] for kind in kinds]
        return cls(
            kinds,
            [
                VoteClassifier(*map(np.array, arrays), intercept)
                for *arrays, intercept in params
            ],
        )

    def reliabilities(self) -> dict[str, dict[str, dict[str, list[float]]]]:
        """Return the against, abstain and for vote rates on non-PII and PII spans, per kind and labeler."""
        return {
            kind.name: {
                labeler: dict(
                    zip(
                        ("harmless", "personal"),
                        classifier.rates[:, index].round(4).tolist(),
                    )
                )
                for index, labeler in enumerate(LABELERS)
            }
            for kind, classifier in zip(self.kinds, self.classifiers)
        }

    def spans(self, text: ColumnLike, threshold: float = 0.5) -> Column:
        """Return a text's PII spans as structs of ``kind``, ``start``, ``end``, ``is_base`` and ``probability``.

        Well-formed candidates of base kinds are always included, and may overlap. Others are included if their
        probability exceeds the threshold and no other span contains them; a malformed candidate of a base kind is
        labeled ``<kind>_like``. Offsets are zero-based code points, with an exclusive end. Spans are sorted by start,
        with ties broken by kind order. Text is never truncated, and null or empty text yields an empty array.
        """
        names = F.lit([kind.name for kind in self.kinds])
        base_kinds = F.lit([kind.is_base for kind in self.kinds])

        def score_span(span: Column) -> Column:
            is_base = base_kinds[span["kind"]] & (
                span["evidence"][list(LABELERS).index("form")] == FOR
            )
            sort_key = {
                "start": span["start"],
                "minus_end": -span["end"],
                "is_added": ~is_base,
            }
            return _struct(
                **sort_key, kind=span["kind"], probability=self._probability(span)
            )

        def drop_contained_spans(spans: Column) -> Column:
            def filter_by_end(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, index: ~span["is_added"]
                    | (-span["minus_end"] > max_ends[index]),
                )

            return let(
                exclusive_scan(
                    F.transform(spans, lambda span: -span["minus_end"]), F.greatest
                ),
                filter_by_end,
            )

        def to_sortable_output(span: Column) -> Column:
            suffix = F.when(span["is_added"] & base_kinds[span["kind"]], "_like")
            offsets = {"start": span["start"], "end": -span["minus_end"]}
            prediction = {
                "is_base": ~span["is_added"],
                "probability": span["probability"],
            }
            output = _struct(
                kind=F.concat_ws("", names[span["kind"]], suffix),
                **offsets,
                **prediction,
            )
            return _struct(
                start=span["start"],
                is_added=span["is_added"],
                kind=span["kind"],
                shown=output,
            )

        scored = F.transform(find_candidate_spans(text, self.kinds), score_span)
        accepted = F.sort_array(
            F.filter(
                scored,
                lambda span: ~span["is_added"] | (span["probability"] > threshold),
            )
        )
        return F.sort_array(
            F.transform(let(accepted, drop_contained_spans), to_sortable_output)
        )["shown"]

    def _probability(self, span: Column) -> Column:
        rows = [
            [classifier.intercept, *classifier.weights.tolist()]
            for classifier in self.classifiers
        ]
        weights = F.from_json(F.lit(str(rows)), "array<array<double>>")[span["kind"]]
        starts = np.cumsum(
            [1, *[len(VOTES)] * len(LABELERS), *_FEATURE_CARDINALITIES[:-1]]
        ).tolist()

        def log_odds(coefs: Column) -> Column:
            return reduce(
                operator.add,
                [coefs[span["evidence"][i] + start] for i, start in enumerate(starts)],
                coefs[0],
            )

        return 1 / (1 + F.exp(-let(weights, log_odds)))


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column using :meth:`SpanModel.spans`, fitting a model on ``documents`` if none is given.

    All rows and columns are preserved, including nulls and duplicates; an existing ``spans`` column is
    overwritten. Empty input yields an empty result.
    """
    return documents.withColumn(
        "spans", (model or SpanModel.fit(documents)).spans("text", threshold)
    )


def redact(text: ColumnLike, spans: ColumnLike) -> Column:
    """Replace each span in the text with a tag such as ``[EMAIL]``; overlapping spans share the first span's tag."""

    def mask_spans(found: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, prev_end: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        segments = F.zip_with(
            found, exclusive_scan(found["end"], F.greatest), build_segment
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(found["end"]), F.size(characters)),
        )

    def mask_if_needed(found: Column) -> Column:
        return F.when(
            F.size(found) > 0, let(F.split(text, ""), partial(mask_spans, found))
        ).otherwise(as_column(text))

    return let(as_column(spans), mask_if_needed)


def find_candidate_spans(
    text: ColumnLike, kinds: Sequence[PiiKind] = PII_KINDS
) -> Column:
    """Return all candidate spans as structs of ``kind`` (an index), ``start``, ``end`` and ``evidence``.

    The evidence array holds the labeler votes followed by the feature levels. Offsets are cumulative sums of the
    lengths of a pattern's matches and of the gaps between them.
    """
    full_text = null_to_empty(text)
    prefilters = sorted({kind.needs for kind in kinds})

    def extract_matches(kind_index: int, kind: PiiKind) -> Column:
        def with_gaps(values: Column) -> Column:
            matches = _struct(
                kind=F.lit(kind_index),
                values=values,
                gaps=F.split(full_text, kind.pattern),
            )
            return F.when(F.size(values) > 0, matches)

        return let(F.regexp_extract_all(full_text, F.lit(kind.pattern), 0), with_gaps)

    def search_kinds(hits: Column) -> Column:
        per_kind = [
            F.when(hits[prefilters.index(kind.needs)], extract_matches(i, kind))
            for i, kind in enumerate(kinds)
        ]
        return F.filter(F.array(*per_kind), lambda found: found.isNotNull())

    def add_evidence(span: Column) -> Column:
        votes = [labeler(span, kinds) for labeler in LABELERS.values()]
        levels = [
            _first_match_index(span[field], patterns)
            for field, patterns in SPAN_FEATURES.values()
        ]
        return _struct(
            kind=span["kind"],
            start=span["start"],
            end=span["end"],
            evidence=F.array(*votes, *levels),
        )

    matches_by_kind = let(F.array(*map(full_text.rlike, prefilters)), search_kinds)
    return F.transform(
        F.flatten(F.transform(matches_by_kind, _add_match_context)), add_evidence
    )


def _add_match_context(found: Column) -> Column:
    """Convert one kind's matches to spans with their offsets and surrounding text."""
    values, gaps = found["values"], found["gaps"]

    def build_span(gap_start: Column, index: Column) -> Column:
        start = gap_start + F.length(gaps[index])
        value = values[index]
        context = {
            "before": F.right(gaps[index], F.lit(CONTEXT_CHARS)),
            "after": F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)),
        }
        return _struct(
            kind=found["kind"],
            start=start,
            end=start + F.length(value),
            value=value,
            **context,
        )

    segment_lengths = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return F.transform(exclusive_scan(segment_lengths, operator.add), build_span)


def _first_match_index(text: Column, patterns: Sequence[str]) -> Column:
    match_indices = [
        F.when(text.rlike(pattern), index) for index, pattern in enumerate(patterns)
    ]
    return F.coalesce(*match_indices, F.lit(len(patterns)))


def _struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))
