"""Load a byte-level BPE vocabulary from a ranks file."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from dwellmark.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for the 50k vocabularies. Merges never cross the boundaries of its matches.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NO_MERGE = -1
NO_TOKEN = -1


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token bytes indexed by id, and the merge rule for each multi-byte token. A token's id is its rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    # Merge pairs packed into sorted integer keys, ending in a sentinel above any valid pair, and their resulting ids.
    pairs: np.ndarray
    merged_ids: np.ndarray
    pattern: str

    def __len__(self) -> int:
        return len(self.tokens)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NO_MERGE``. Pairs containing ``NO_TOKEN`` never merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged_ids[indices], NO_MERGE
        )


def load_vocabulary(path: str | None = None, pattern: str = WORD_PATTERN) -> Vocabulary:
    """Load a ranks file with one base64 token and rank per line. Defaults to the multilingual file in TOKENIZER_DIR.

    The file is only needed on the driver. The vocabulary (about 1.5 MB) is shipped to executors in the task closure.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise InputError(
            f"Name a file of ranks, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {DEFAULT_RANKS_FILE}"
        )
    return _load_ranks_file(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANKS_FILE),
        pattern,
    )


@lru_cache(maxsize=4)
def _load_ranks_file(path: str, pattern: str) -> Vocabulary:
    fields = Path(path).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
    if None in byte_ids or sorted(ranks.values()) != list(range(len(ranks))):
        raise InputError(
            f"{path} must rank every single byte, and use each rank from 0 once"
        )
    merges = [(len(ranks) << 32, NO_MERGE)]
    for token, rank in ranks.items():
        if len(token) > 1:
            parts = _recover_merge_parts(token, ranks)
            if len(parts) != 2:
                raise InputError(
                    f"{path} is not the result of merges: no two earlier tokens make {token!r}"
                )
            merges.append((ranks[parts[0]] << 32 | ranks[parts[1]], rank))
    pairs, merged_ids = np.array(sorted(merges), np.int64).T
    tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
    return Vocabulary(
        tokens,
        np.array(byte_ids, np.int32),
        pairs.copy(),
        merged_ids.astype(np.int32),
        pattern,
    )


def _recover_merge_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Recover a token's merge parts by applying lower-ranked merges to its bytes. Ranks files do not store merges."""
    token_rank = ranks[token]
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, token_rank), pos)
            for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        )
        if rank >= token_rank:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts
