"""Byte-pair merging of many pieces of text side by side.

In every round each piece merges its first pair of lowest rank, as the merging of a single piece
would, so the rounds are as many as the merges of the piece that needs most. Pieces without a
pair to merge leave.
"""

from __future__ import annotations

import numpy as np

from tripyard.llm.token_counts import byte_letters

#: Bytes up to which a piece is merged beside others; longer ones would prolong the rounds.
LONG = 64


def gathered(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sizes of the chosen ranges, their values one after the other)."""
    begins, sizes = begins[which], sizes[which]
    ends = np.cumsum(sizes)
    return sizes, values[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class PieceMerger:
    """Token ids of pieces, for a tokenizer file's byte-level merge model."""

    def __init__(self, model: dict):
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        merged = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs], np.int64).reshape(-1, 3)
        self.none = len(merged)
        self.merged = merged[:, 2]
        self.keys, self.ranks = np.unique(merged[:, 0] << 32 | merged[:, 1], return_index=True)
        # Ranks of two letters; the second may end the piece.
        self.letters = self._rank(self.inner[:, None], np.concatenate([self.inner, self.last])[None, :])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none)

    def __call__(self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each piece, all ids) of pieces given as ranges of bytes, of 1 to LONG each."""
        _, data = gathered(values, starts, sizes, np.arange(len(sizes)))
        piece = np.repeat(np.arange(len(sizes)), sizes)
        final = np.zeros(len(data), bool)
        final[np.cumsum(sizes) - 1] = True
        symbols = np.where(final, self.last[data], self.inner[data])
        rank = np.full(len(symbols), self.none)
        inside = np.flatnonzero(~final)
        rank[inside] = self.letters[data[inside], data[inside + 1] + 256 * final[inside + 1]]
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], final[:-1]]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            over = best >> 32 == self.none
            gone = np.repeat(over, np.diff(starts, append=len(symbols)))
            done.append((piece[gone], symbols[gone]))
            at = best[~over] & 0xFFFFFFFF
            symbols[at] = self.merged[rank[at]]
            final[at] = final[at + 1]
            kept = ~gone
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, piece, final, rank = symbols[kept], piece[kept], final[kept], rank[kept]
            # Only pairs with the new symbol have new ranks.
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self.none
            changed = changed[~final[changed]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        piece, symbols = (np.concatenate([d[i] for d in done] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return np.bincount(piece, minlength=len(sizes)), symbols[np.argsort(piece, kind="stable")]
