"""Format conversations as token sequences with a loss mask, applying the chat template at the token level.

Each text is encoded independently, and template markers are inserted as reserved ids beyond the vocabulary. As a
result, no token crosses a turn boundary, the loss mask is exact, and input text cannot inject a marker.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from dwellmark.functions.columns import ColumnLike
from dwellmark.llm.bpe import encode_apart
from dwellmark.llm.text import null_to_empty
from dwellmark.llm.vocabulary import Vocabulary
from dwellmark.operators.joins import attach
from dwellmark.operators.ordering import with_running_totals
from dwellmark.staging import stage

SEQUENCE_KEY = ("conv_id", "part", "parts")
PART_BYTES = 2**20
# Estimated bytes that each turn adds to a part, on top of its role and text.
_TURN_OVERHEAD_BYTES = 32
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_TURN_TEXT_FIELDS = ("role", "text", "learned")
_PARSED_FIELDS = {
    "formatted_chars": pa.int64(),
    "turns": pa.list_(pa.struct(dict.fromkeys(_TURN_TEXT_FIELDS, pa.string()))),
}
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. Each has a reserved id: the vocabulary size plus its index in `controls`.

    A sequence starts with ``begin``, and each turn is wrapped in the two ``markers`` for its role. For any other role,
    the role name is written between the first two ``other_markers``, and the third closes the turn's text.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_markers: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    learned_role: str = "assistant"
    # Whether to include the closing marker of ``learned_role`` turns in the loss, so the model learns to stop.
    learn_to_stop: bool = False
    escape_mark: str = "\N{WORD JOINER}"

    def __post_init__(self) -> None:
        openers = [
            self.begin,
            self.other_markers[0],
            *[opener for opener, _ in self.markers.values()],
        ]
        closers = {
            *self.other_markers[1:],
            *[closer for _, closer in self.markers.values()],
        }
        if len(set(openers) - closers) < len(openers):
            raise ValueError(
                "A marker that opens a sequence or turn must have no other use"
            )
        if len(self.escape_mark) != 1 or any(
            len(text) < 2 or self.escape_mark in text for text in self.controls
        ):
            raise ValueError(
                "Control strings need two characters or more, and the escape mark is one that they lack"
            )

    @property
    def controls(self) -> list[str]:
        """All control strings, ordered by reserved id."""
        return list(
            dict.fromkeys(
                [
                    self.begin,
                    *itertools.chain(*self.markers.values()),
                    *self.other_markers,
                ]
            )
        )

    def escape(self, text: ColumnLike) -> Column:
        """Insert ``escape_mark`` after the first character of each control string, and double existing escape marks."""
        to_escape = [*self.controls, self.escape_mark]
        # Checking the first character up front avoids evaluating the full alternation at most positions.
        first_chars = re.escape("".join(sorted({text[0] for text in to_escape})))
        pattern = "|".join(map(re.escape, to_escape))
        return F.regexp_replace(
            text, f"(?s)(?=[{first_chars}])(?={pattern}).", "$0\\" + self.escape_mark
        )

    def unescape(self, text: ColumnLike) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape_mark)}(.)", "$1")


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format conversations as rows of ``conv_id``, ``part``, ``parts``, ``input_ids``, ``loss_mask`` and ``text``.

    To keep rows small enough for a task, conversations larger than ``part_bytes`` are split across rows, with ``part``
    numbered from 0. Concatenating the parts in order gives the same ids, mask and text regardless of part size. Turns
    are never split, so a part's last turn may push it over the limit.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    gives an empty result. The shuffle happens before tokenization.
    """
    escaped = [
        template.escape(null_to_empty(name)).alias(name) for name in ("role", "text")
    ]
    size = (
        F.octet_length(F.concat_ws("", "role", "text")).cast("bigint")
        + _TURN_OVERHEAD_BYTES
    ).alias("bytes")
    rows = _assign_parts(
        turns.select(
            "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *escaped, size
        ),
        part_bytes,
    )
    grouped = rows.groupBy(*SEQUENCE_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    )
    turn_segments = F.flatten(
        F.transform("turns", lambda turn: _turn_segments(turn, template))
    )
    begin_segment = F.array_repeat(
        _segment(template.begin), (F.col("part") == 0).cast("int")
    )
    segmented = grouped.select(
        *SEQUENCE_KEY, F.concat(begin_segment, turn_segments).alias("segments")
    )

    @F.arrow_udf("struct<input_ids: array<int>, loss_mask: array<boolean>>")
    def encode_texts(sequences: pa.Array) -> pa.Array:
        return _assemble_sequences(sequences, vocabulary, template)

    text_expr = "array_join(transform(segments, segment -> concat(segment.marker, segment.text)), '') AS text"
    return segmented.withColumn("tokens", encode_texts("segments")).selectExpr(
        *SEQUENCE_KEY, "tokens.*", text_expr
    )


def decode_turns(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode sequences using only their ids and masks. Return the sequence key, ``formatted_chars`` and ``turns``.

    Each turn has ``role``, ``text`` and ``learned`` (the text included in the loss), all unescaped.
    """
    encoded = sequences.select(*SEQUENCE_KEY, "input_ids", "loss_mask")
    schema = StructType(
        [
            *encoded.schema[: len(SEQUENCE_KEY)],
            *from_arrow_schema(pa.schema(_PARSED_FIELDS)),
        ]
    )
    token_bytes = [
        *vocabulary.tokens.to_pylist(),
        *[control.encode() for control in template.controls],
    ]
    roles = {opener.encode(): role for role, (opener, _) in template.markers.items()}
    parser = _SequenceParser(
        np.array(token_bytes, object),
        len(vocabulary),
        roles,
        template.other_markers[0].encode(),
    )

    def unescape_turn(turn: Column) -> Column:
        return F.struct(
            *[template.unescape(turn[name]).alias(name) for name in _TURN_TEXT_FIELDS]
        )

    return encoded.mapInArrow(parser.parse_batches, schema).withColumn(
        "turns", F.transform("turns", unescape_turn)
    )


def compute_conversation_digests(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the :func:`decode_turns` output, for auditing sequences.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes all text
    included in the loss. Hashing is order-dependent, so multipart conversations are streamed one part at a time.
    """
    sorted_parts = (
        sequences.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    texts = decode_turns(
        sequences.where("parts = 1").union(sorted_parts), vocabulary, template
    ).selectExpr(
        *SEQUENCE_KEY,
        "size(turns) AS n_turns",
        "formatted_chars",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS transcript",
        "array_join(turns.learned, '') AS learned",
    )
    schema = StructType([texts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    return texts.mapInArrow(partial(_compute_digests, to_arrow_schema(schema)), schema)


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``parts`` columns, computing running totals only for conversations over ``part_bytes``."""
    sizes = df.groupBy("conv_id").agg(
        F.count("*").alias("length"), F.sum("bytes").alias("size")
    )
    oversized = stage(sizes.where(F.col("size") > part_bytes))
    within_limit = (
        attach(df, oversized, ["conv_id"], "left_anti", null_safe=True, weight="length")
        if oversized.rows
        else df
    )
    single_part = within_limit.selectExpr("*", "0L AS part", "1L AS parts")
    if not oversized.rows:
        return single_part
    over_limit = stage(
        attach(df, oversized, ["conv_id"], "left_semi", null_safe=True, weight="length")
    )
    with_totals = with_running_totals(
        over_limit, ["bytes"], _TURN_ORDER, by=["conv_id"], fine=True
    )
    bucketed = stage(
        with_totals.withColumn(
            "stretch", F.expr(f"(running_bytes - bytes) DIV {part_bytes}")
        )
    ).frame
    # A long turn can leave gaps in the byte-offset buckets (``stretch``), so renumber the non-empty ones consecutively.
    buckets = stage(
        bucketed.groupBy("conv_id", "stretch").agg(
            F.count("*").alias("length"), F.expr("1L AS one")
        )
    )
    part_numbers = with_running_totals(buckets, ["one"], ["stretch"], by=["conv_id"])
    multipart = attach(
        bucketed, part_numbers, ["conv_id", "stretch"], null_safe=True, weight="length"
    )
    return single_part.union(
        multipart.selectExpr(*df.columns, "running_one - 1", "total_one")
    )


def _segment(
    marker: str, text: Column | str = "", in_loss: Column | bool = False
) -> Column:
    """Build a struct of a marker, the text that follows it, and whether that text is included in the loss."""
    return F.struct(
        F.lit(marker).alias("marker"),
        F.lit(text).alias("text"),
        F.lit(in_loss).alias("learned"),
    )


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def wrap_text(opener: str, closer: str) -> list[Column]:
        return [
            _segment(opener, turn["text"], turn["role"] == template.learned_role),
            _segment(closer),
        ]

    role_opener, *text_markers = template.other_markers
    cases = [
        F.when(turn["role"] == role, F.array(*wrap_text(*markers)))
        for role, markers in template.markers.items()
    ]
    return F.coalesce(
        *cases, F.array(_segment(role_opener, turn["role"]), *wrap_text(*text_markers))
    )


def _assemble_sequences(
    sequences: pa.ListArray, vocabulary: Vocabulary, template: ChatTemplate
) -> pa.StructArray:
    """Build token ids and loss masks for all segments as flat arrays, then split them by sequence.

    Marker positions are the prefix sums of the segment lengths. The mask is the prefix sum of a difference array, with
    +1 at the start of each text included in the loss and -1 at its end.
    """
    markers, texts, in_loss = sequences.flatten().flatten()
    encoded = encode_apart(texts, vocabulary)
    text_offsets = encoded.offsets.to_numpy()
    marker_ids = pc.index_in(markers, pa.array(template.controls)).to_numpy() + len(
        vocabulary
    )
    ids = np.insert(encoded.values.to_numpy(), text_offsets[:-1], marker_ids)

    marker_positions = text_offsets + np.arange(len(text_offsets))
    loss_segments = np.flatnonzero(in_loss)
    deltas = np.zeros(len(ids) + 1, np.int8)
    deltas[marker_positions[loss_segments] + 1] += 1
    deltas[marker_positions[loss_segments + 1] + template.learn_to_stop] -= 1
    mask = np.cumsum(deltas[:-1], dtype=np.int8) > 0

    sequence_offsets = marker_positions[
        np.append(0, np.cumsum(sequences.value_lengths()))
    ]
    per_sequence = [
        pa.ListArray.from_arrays(sequence_offsets, values) for values in (ids, mask)
    ]
    return pa.StructArray.from_arrays(per_sequence, ["input_ids", "loss_mask"])


@dataclass(frozen=True)
class _SequenceParser:
    """Splits sequences into turns at reserved ids. ``spellings`` maps every id, including reserved ids, to its bytes."""

    spellings: np.ndarray
    first_reserved: int
    roles: Mapping[bytes, str]
    role_opener: bytes

    def parse_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists, masks = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("input_ids", "loss_mask")
            )
            lengths = [len(self._text(ids)) for ids in id_lists]
            turns = [list(self._turns(ids, mask)) for ids, mask in zip(id_lists, masks)]
            parsed = map(pa.array, (lengths, turns), _PARSED_FIELDS.values())
            yield pa.record_batch(
                [*batch.select(SEQUENCE_KEY).columns, *parsed],
                [*SEQUENCE_KEY, *_PARSED_FIELDS],
            )

    def _turns(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[str, str, str]]:
        marker_positions = np.flatnonzero(ids >= self.first_reserved).tolist()
        spans = (
            (self.spellings[ids[pos]], slice(pos + 1, end))
            for pos, end in itertools.pairwise(marker_positions)
        )
        for marker, span in spans:
            role = self.roles.get(marker)
            if marker == self.role_opener:
                role, (_, span) = self._text(ids[span]), next(spans)
            if role is not None:
                yield role, self._text(ids[span]), self._text(ids[span][mask[span]])

    def _text(self, ids: np.ndarray) -> str:
        return b"".join(self.spellings[ids].tolist()).decode(errors="replace")


def _compute_digests(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for row in batch.to_pylist():
            if row["part"] == 0:
                transcript_hash = hashlib.sha256()
                loss_hash = hashlib.sha256()
                counts = Counter()
            transcript_hash.update(row["transcript"].encode())
            loss_hash.update(row["learned"].encode())
            counts.update(
                {name: row[name] for name in ("n_turns", "formatted_chars")},
                loss_chars=len(row["learned"]),
            )
            if row["part"] == row["parts"] - 1:
                digests = {
                    "turns_sha256": transcript_hash.hexdigest(),
                    "loss_sha256": loss_hash.hexdigest(),
                }
                results.append({"conv_id": row["conv_id"], **counts, **digests})
        yield pa.RecordBatch.from_pylist(results, schema)
