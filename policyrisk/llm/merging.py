"""Byte-pair encoding (BPE): merge each piece's lowest-ranked adjacent pair first, leftmost on ties."""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from policyrisk.llm.texts import flatten_bytes, lengths_to_offsets

# Pieces up to this length use the vectorized merge and are cached; longer ones are merged individually with a heap.
SHORT_PIECE_BYTES = 48
CACHED_PIECES = 100_000

TOKEN_LISTS = pa.list_(pa.int32())
NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Encodes pieces as token ids, caching the first ``CACHED_PIECES`` short pieces in each task.

    ``byte_ids`` maps each byte to its token id, ``ranks`` maps each mergeable pair of ids to its
    rank, and ``merged_ids`` maps each rank to the resulting token id.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
    ):
        self.byte_ids = np.array(byte_ids, np.int64)
        self.merged_ids = np.array(merged_ids, np.int64)
        self.ranks = {left << 32 | right: rank for (left, right), rank in ranks.items()}
        self.pairs = pd.Index(list(self.ranks), np.int64)
        self.pair_ranks = np.array([*self.ranks.values(), NO_RANK])
        self.cached_pieces = pa.array([], pa.large_binary())
        self.cached_tokens = pa.array([], TOKEN_LISTS)

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece. Pieces must be distinct and non-empty."""
        positions = (
            pc.index_in(pieces, value_set=self.cached_pieces)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_short = pc.binary_length(pieces).to_numpy() <= SHORT_PIECE_BYTES
        short_indices = np.flatnonzero((positions < 0) & is_short)
        long_indices = np.flatnonzero(~is_short)
        tokens = pa.concat_arrays(
            [
                self.cached_tokens,
                self._merge_side_by_side(pieces.take(short_indices)),
                pa.array(
                    map(self._merge_with_heap, pieces.take(long_indices).to_pylist()),
                    TOKEN_LISTS,
                ),
            ]
        )
        positions[np.concatenate([short_indices, long_indices])] = np.arange(
            len(self.cached_tokens), len(tokens)
        )

        pieces_to_cache = pieces.take(
            short_indices[: CACHED_PIECES - len(self.cached_pieces)]
        )
        self.cached_pieces = pa.concat_arrays([self.cached_pieces, pieces_to_cache])
        self.cached_tokens = tokens[: len(self.cached_pieces)]
        return tokens.take(positions)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. Unknown pairs get index -1, which selects the last entry, ``NO_RANK``."""
        return self.pair_ranks[self.pairs.get_indexer(left << 32 | right)]

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        """Apply one merge per piece in each vectorized step. Each piece ends in a -1 sentinel that never merges."""
        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        tokens = np.insert(self.byte_ids[data], offsets[1:], -1)
        ranks = self._ranks_of(tokens, np.roll(tokens, -1))
        while (ranks < NO_RANK).any():
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)),
                lengths_to_offsets(lengths + 1)[:-1],
            )
            can_merge = best >> 32 < NO_RANK
            positions = best[can_merge] & 0xFFFFFFFF
            tokens[positions] = self.merged_ids[ranks[positions]]
            ranks[positions] = self._ranks_of(tokens[positions], tokens[positions + 2])
            ranks[positions - 1] = self._ranks_of(
                tokens[positions - 1], tokens[positions]
            )
            keep_mask = np.ones(len(tokens), bool)
            keep_mask[positions + 1] = False
            tokens = tokens.compress(keep_mask)
            ranks = ranks.compress(keep_mask)
            lengths -= can_merge
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), tokens[tokens >= 0].astype(np.int32)
        )

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        """Merge a piece of any length in O(n log n), using a linked list that ends in a -1 sentinel."""
        get_rank = self.ranks.get
        tokens = [*self.byte_ids[list(piece)].tolist(), -1]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 1))
        ranks = (get_rank(left << 32 | right) for left, right in pairwise(tokens))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = int(self.merged_ids[rank]), -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank(tokens[left] << 32 | tokens[right])) is not None:
                    heappush(heap, (rank, left))
        return [token for token in tokens if token >= 0]
