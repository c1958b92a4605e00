"""Rank and select queries on byte masks, using a Fenwick tree over fixed blocks (Fenwick, 1994)."""

import numpy as np


class FenwickTree:
    """Prefix sums of several counters per block. All queries are vectorized."""

    def __init__(self, counts: np.ndarray):
        """Build the tree from ``counts``, which has one row per block and one column per counter."""
        self.nodes = np.vstack([np.zeros((1, counts.shape[1]), np.int64), counts])
        for level in range(len(counts).bit_length()):
            step = 1 << level
            parents = self.nodes[2 * step :: 2 * step]
            parents += self.nodes[step :: 2 * step][: len(parents)]

    def totals_before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at each of the given block indices."""
        totals = np.zeros((len(blocks), self.nodes.shape[1]), np.int64)
        while blocks.any():
            totals += self.nodes[blocks]
            blocks = blocks & (blocks - 1)
        return totals

    def descend(
        self, counter_index: int, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block where a counter reaches each rank, and its exclusive prefix sums.

        Uses binary lifting: the step size halves at each level, and a step is taken only if the
        prefix sum stays below the rank.
        """
        blocks = np.zeros(len(ranks), np.int64)
        n_blocks = len(self.nodes) - 1
        totals = np.zeros((len(ranks), self.nodes.shape[1]), np.int64)
        for level in reversed(range(n_blocks.bit_length())):
            next_blocks = blocks + (1 << level)
            next_totals = totals + self.nodes[np.minimum(next_blocks, n_blocks)]
            advance = (next_blocks <= n_blocks) & (
                next_totals[:, counter_index] < ranks
            )
            blocks[advance], totals[advance] = (
                next_blocks[advance],
                next_totals[advance],
            )
        return blocks, totals


class MarkIndex:
    """Rank/select index over several boolean masks of a byte array.

    Each query scans at most one block.
    """

    def __init__(self, masks: list[np.ndarray], block_bytes: int):
        length = len(masks[0])
        padded = np.zeros((len(masks), (length // block_bytes + 1) * block_bytes), bool)
        padded[:, :length] = masks
        self.blocks = padded.reshape(len(masks), -1, block_bytes)
        self.tree = FenwickTree(np.count_nonzero(self.blocks, axis=2).T)

    def counts_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits of each mask before each position."""
        blocks, offsets = np.divmod(positions, self.blocks.shape[2])
        return self.tree.totals_before(blocks) + self._leading(blocks, offsets)

    def counts_through(self, mask_index: int, ranks: np.ndarray) -> np.ndarray:
        """Count each mask's set bits in the shortest prefix where one mask reaches each rank."""
        blocks, totals = self.tree.descend(mask_index, ranks)
        remaining = ranks - totals[:, mask_index]
        cumulative = self.blocks[mask_index, blocks].cumsum(axis=1, dtype=np.int32)
        offsets = np.count_nonzero(cumulative < remaining[:, None], axis=1) + (
            remaining > 0
        )
        return totals + self._leading(blocks, offsets)

    def _leading(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        in_prefix = np.arange(self.blocks.shape[2]) < lengths[:, None]
        return np.count_nonzero(self.blocks[:, blocks] & in_prefix, axis=2).T
