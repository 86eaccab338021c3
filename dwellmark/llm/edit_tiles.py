"""Find word pairs at edit distance 1 using vectorized comparisons of blocks of padded code points.

Two distinct words differ by one insertion, deletion or substitution if and only if their common prefix and suffix
lengths sum to at least the longer word's length minus one. Both lengths come from elementwise comparisons, so an entire
tile of pairs is evaluated at once, without an edit-distance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_WORDS = 16
# Number of tiles compared per array operation. Bounds memory usage without affecting results.
_TILE_BATCH_SIZE = 1024
# Outside the Unicode range, so it never matches a real character.
_PADDING_CODE_POINT = 0x110000


def find_single_edit_pairs(
    words: Sequence[str], buckets: np.ndarray, max_len: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left index, right index, first mismatch offset) for ``words`` at edit distance 1.

    Words must have ``max_len`` or ``max_len - 1`` code points and be sorted by ``buckets`` in ascending order. Each
    pair is emitted once, provided both words share a bucket and at least one has length ``max_len``.
    """
    is_short = np.fromiter(map(len, words), np.int64) < max_len
    forward = (
        np.array(words, f"U{max_len}").view(np.uint32).reshape(len(words), max_len)
    )
    forward[is_short, -1] = _PADDING_CODE_POINT
    backward = np.where(is_short[:, None], np.roll(forward, 1, axis=1), forward)[
        :, ::-1
    ]
    forward, backward, short_mask = (
        _split_into_blocks(forward),
        _split_into_blocks(backward),
        _split_into_blocks(is_short),
    )
    bucket_ends = _split_into_blocks(np.searchsorted(buckets, buckets, side="right"))
    indices = _split_into_blocks(np.arange(bucket_ends.size))

    for left, right in _iter_tiles(bucket_ends.max(axis=0)):
        right_indices = indices[None, :, right]
        in_bucket = (indices[:, None, left] < right_indices) & (
            right_indices < bucket_ends[:, None, left]
        )
        pair_mask = in_bucket & ~(
            short_mask[:, None, left] & short_mask[None, :, right]
        )
        prefix_len, suffix_len = (
            _common_prefix_length(columns, left, right, pair_mask)
            for columns in (forward, backward)
        )
        row, column, tile = np.nonzero(
            pair_mask
            & (prefix_len + suffix_len >= max_len - 1)
            & (prefix_len < max_len)
        )
        yield indices[row, left[tile]], indices[column, right[tile]], prefix_len[
            row, column, tile
        ]


def _split_into_blocks(rows: np.ndarray) -> np.ndarray:
    """Zero-pad the rows and split them into blocks. The last two axes are (offset within block, block index)."""
    padding = np.zeros((-len(rows) % BLOCK_WORDS, *rows.shape[1:]), rows.dtype)
    return np.ascontiguousarray(
        np.concatenate([rows, padding]).reshape(-1, BLOCK_WORDS, *rows.shape[1:]).T
    )


def _iter_tiles(max_bucket_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of block pairs, pairing each block with itself and every later block that shares a bucket."""
    blocks = np.arange(len(max_bucket_ends))
    distance = 0
    while len(blocks):
        for start in range(0, len(blocks), _TILE_BATCH_SIZE):
            left = blocks[start : start + _TILE_BATCH_SIZE]
            yield left, left + distance
        distance += 1
        blocks = blocks[max_bucket_ends[blocks] > (blocks + distance) * BLOCK_WORDS]


def _common_prefix_length(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each word pair selected by ``pair_mask`` in each tile."""
    lengths = np.zeros(pair_mask.shape, np.min_scalar_type(2 * len(columns)))
    matches = pair_mask.copy()
    for column in columns:
        matches &= (
            column.take(left, axis=1)[:, None] == column.take(right, axis=1)[None]
        )
        if not matches.any():
            break
        lengths += matches.view(np.uint8)
    return lengths
