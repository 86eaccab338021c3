"""Vectorized byte-level BPE encoding and decoding.

Instead of encoding one word at a time, each task collects the distinct words in a large slice of the corpus and
concatenates their bytes. An inverted index maps each mergeable pair to its positions. Merges are applied in rank order
to all occurrences of a pair at once, and only the neighbouring positions are reindexed. A word's token ids do not
depend on its slice, so no shuffle is needed.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellmark.functions.columns import ColumnLike
from dwellmark.llm.rows import restore_columns, stash_columns
from dwellmark.llm.text import encode_utf8
from dwellmark.llm.vocabulary import NO_MERGE, NO_TOKEN, Vocabulary

# Texts that start within the same range of this many bytes form one slice, which bounds memory use while merging.
SLICE_BYTES = 6 * 2**20
# Approximate number of words in each output chunk of a slice.
PIECE_WORDS = 200_000
# Maximum number of positions added to the index per batch.
_INDEX_BATCH_SIZE = 200_000


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids``, their ``decoded`` bytes, and the token count ``n_tokens``.

    Existing columns with these names are overwritten. Null is encoded as empty text, and no string is treated as a
    special token. All rows are preserved, including duplicates, and empty input gives an empty result. Each text is
    encoded in a single task without truncation.
    """
    texts = stash_columns(documents, "text", text=encode_utf8("text"))
    schema = StructType(
        [
            *texts.drop("text").schema,
            *StructType.fromDDL("token_ids array<int>, decoded binary"),
        ]
    )
    encoded = texts.mapInArrow(partial(_tokenize_batches, vocabulary), schema)
    with_counts = encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))
    return restore_columns(
        with_counts, documents.drop("text"), "token_ids", "decoded", "n_tokens"
    )


def encode_apart(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text independently to token ids within the current task. Null is treated as empty text."""
    chunks = _encode_in_chunks(texts.cast(pa.binary()).fill_null(b""), vocabulary)
    return pa.chunked_array(list(chunks), pa.list_(pa.int32())).combine_chunks()


def decode(token_ids: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains an out-of-vocabulary id."""

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_tokens(id_lists, vocabulary)

    return decode_ids(token_ids)


def apply_merges(
    words: Sequence[bytes] | pa.Array, vocabulary: Vocabulary
) -> pa.ListArray:
    """Apply BPE merges in rank order and return the token ids of each word."""
    words = pa.array(words, pa.binary())
    byte_offsets = _lengths_to_offsets(pc.binary_length(words))
    (concatenated,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), b""
    )
    byte_ids = vocabulary.byte_ids[np.frombuffer(concatenated.as_py(), np.uint8)]
    state = _MergeState(np.insert(byte_ids, byte_offsets, NO_TOKEN), vocabulary)
    while state.pending:
        state.merge(heapq.heappop(state.pending))
    is_token = state.tokens != NO_TOKEN
    token_offsets = np.cumsum(is_token, dtype=np.int32)[
        byte_offsets + np.arange(len(byte_offsets))
    ]
    return pa.ListArray.from_arrays(token_offsets, state.tokens[is_token])


class _MergeState:
    """A doubly linked list of all words' tokens, with an inverted index from mergeable pairs to their positions.

    ``NO_TOKEN`` marks word boundaries and tokens that were merged into their left neighbour. Each pair is keyed by its
    merged token id. ``pending`` is a min-heap of the pairs in the index.
    """

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        positions = np.arange(len(tokens), dtype=np.int32)
        # Merges access scattered positions, so keep all fields of a node in one cache line.
        nodes = np.column_stack(
            [tokens, positions - 1, positions + 1, np.full_like(positions, NO_MERGE)]
        )
        self.tokens, self.before, self.after, self.pair_at = nodes.T
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        for start in range(0, len(positions) - 1, _INDEX_BATCH_SIZE):
            self._index(positions[:-1][start : start + _INDEX_BATCH_SIZE])

    def merge(self, merged_id: int) -> None:
        """Apply one merge to all remaining occurrences of its pair."""
        candidates = np.concatenate(self.index.pop(merged_id), dtype=np.intp)
        left = np.sort(candidates[self.pair_at[candidates] == merged_id])
        if not len(left):
            return
        right = self.after[left].astype(np.intp)
        overlaps = right[:-1] == left[1:]
        if overlaps.any():
            # Overlapping pairs, as in "aaaaa", merge left to right, so every other pair is skipped.
            indices = np.arange(len(left))
            run_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            should_merge = (indices - run_start) % 2 == 0
            left = left[should_merge]
            right = right[should_merge]
        successors = self.after[right]
        predecessors = self.before[left]
        self.tokens[left], self.tokens[right] = merged_id, NO_TOKEN
        self.pair_at[right] = NO_MERGE
        self.after[left], self.before[successors] = successors, left
        # Skip predecessors consumed by this merge: the tokens they merged into are already in ``left``.
        self._index(
            np.concatenate([predecessors[self.tokens[predecessors] != NO_TOKEN], left])
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Stale entries are left in place and skipped at merge time."""
        pairs = self.pair_at[positions] = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        entries = np.sort((pairs.astype(np.int64) << 32 | positions)[pairs != NO_MERGE])
        pairs = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(pairs != np.append(NO_MERGE, pairs[:-1])).tolist()
        for pair, start, end in zip(
            pairs[starts].tolist(), starts, [*starts[1:], len(pairs)]
        ):
            if pair not in self.index:
                self.index[pair] = []
                heapq.heappush(self.pending, pair)
            self.index[pair].append(positions[start:end])


def _encode_in_chunks(
    texts: pa.Array, vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Yield token ids for one chunk of texts at a time, preserving input order."""
    for corpus_slice in _chunk_by_size(texts, pc.binary_length(texts), SLICE_BYTES):
        words, word_indices = _dictionary_encode_words(
            corpus_slice, regex.compile(vocabulary.pattern)
        )
        word_tokens = apply_merges(words, vocabulary)
        for chunk in _chunk_by_size(
            word_indices, word_indices.value_lengths(), PIECE_WORDS
        ):
            tokens = word_tokens.take(chunk.flatten())
            yield pa.ListArray.from_arrays(
                tokens.offsets.take(_lengths_to_offsets(chunk.value_lengths())),
                tokens.values,
            )


def _chunk_by_size(
    items: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Split ``items`` into contiguous chunks, each with a total size of about ``target_size``."""
    _, starts = np.unique(
        _lengths_to_offsets(sizes)[:-1] // target_size, return_index=True
    )
    return (
        items[start:end] for start, end in itertools.pairwise([*starts, len(items)])
    )


def _dictionary_encode_words(
    texts: pa.Array, pattern: regex.Pattern
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words and, for each text, a list of indices into them."""
    words_per_text = [_pretokenize(text.as_py(), pattern) for text in texts]
    encoded = pa.concat_arrays(words_per_text).dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(
        _lengths_to_offsets(list(map(len, words_per_text))), encoded.indices
    )


def _pretokenize(data: bytes, pattern: regex.Pattern) -> pa.Array:
    """Return each match of ``pattern`` as bytes. Invalid UTF-8 bytes are treated as non-alphanumeric characters."""
    try:
        matches = pattern.findall(data.decode(), concurrent=False)
    except UnicodeDecodeError:
        escaped = pattern.findall(data.decode(errors="surrogateescape"))
        matches = [word.encode(errors="surrogateescape") for word in escaped]
    return pa.array(matches, pa.binary())


def _decode_tokens(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.values
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary))), ids, None
    )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(id_lists.offsets, vocabulary.tokens.take(valid_ids)),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _tokenize_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("text")
        offset = 0
        for ids in _encode_in_chunks(batch["text"], vocabulary):
            with_ids = passthrough.slice(offset, len(ids)).append_column(
                "token_ids", ids
            )
            yield with_ids.append_column("decoded", _decode_tokens(ids, vocabulary))
            offset += len(ids)


def _lengths_to_offsets(lengths: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))
