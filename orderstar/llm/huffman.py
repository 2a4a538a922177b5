"""Canonical, length-limited Huffman codes over numpy arrays of ids."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
BLOCK_IDS = 1024


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package-merge; 0 for unused ids."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    level, are_leaves = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        are_leaves.append(order < len(leaves))
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(are_leaves):
        n = int(is_leaf[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


class Codebook:
    """The canonical code that a table of code lengths by id defines."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        sizes = self.lengths[order]
        spans = np.int64(1) << (MAX_BITS - sizes)
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = firsts >> (MAX_BITS - sizes)
        # what any 16 bits begin with: the id and the length of its code
        self.table_ids = np.zeros(1 << MAX_BITS, np.uint32)
        self.table_sizes = np.ones(1 << MAX_BITS, np.uint8)
        filled = int(spans.sum())
        self.table_ids[:filled] = np.repeat(order, spans)
        self.table_sizes[:filled] = np.repeat(sizes, spans)

    def encode(self, ids: np.ndarray, starts: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode several lists of ids, list i being ``ids[starts[i]:starts[i + 1]]``.

        Returns the bytes of all lists, where each list's bytes start, the bit
        offset inside its list of every block of ``BLOCK_IDS`` ids, and where
        each list's blocks start.
        """
        sizes = self.lengths[ids]
        bits = np.append(0, np.cumsum(sizes))
        list_bits = np.diff(bits[starts])
        byte_starts = np.append(0, np.cumsum((list_bits + 7) // 8))
        counts = np.diff(starts)
        # bit position of each id's code once every list starts on a whole byte
        at = bits[:-1] + np.repeat(byte_starts[:-1] * 8 - bits[starts[:-1]], counts)
        n_blocks = (counts + BLOCK_IDS - 1) // BLOCK_IDS
        block_starts = np.append(0, np.cumsum(n_blocks))
        within = np.arange(block_starts[-1]) - np.repeat(block_starts[:-1], n_blocks)
        firsts = np.repeat(starts[:-1], n_blocks) + within * BLOCK_IDS
        block_bits = at[firsts] - 8 * np.repeat(byte_starts[:-1], n_blocks)
        # codes never share bits, so adding them up in 64-bit windows joins them
        words = np.zeros(int(byte_starts[-1]) // 4 + 3, np.uint64)
        if len(ids):
            word = at >> 5
            shifted = self.codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
            edges = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sums = np.add.reduceat(shifted, edges)
            words[word[edges]] += sums >> np.uint64(32)
            words[word[edges] + 1] += sums & np.uint64(0xFFFFFFFF)
        packed = words.astype(">u4").view(np.uint8)[:int(byte_starts[-1])]
        return packed, byte_starts, block_bits, block_starts

    def decode(self, packed: np.ndarray, byte_starts: np.ndarray, block_bits: np.ndarray,
               block_starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all lists, joined; ``counts`` has the ids of each list.

        Blocks are independent: step k reads the k-th id of every block at once.
        """
        n_blocks = np.diff(block_starts)
        within = np.arange(block_starts[-1]) - np.repeat(block_starts[:-1], n_blocks)
        left = np.minimum(np.repeat(counts, n_blocks) - within * BLOCK_IDS, BLOCK_IDS)
        firsts = np.repeat(np.cumsum(counts) - counts, n_blocks) + within * BLOCK_IDS
        at = block_bits + 8 * np.repeat(byte_starts[:-1], n_blocks)
        order = np.argsort(-left, kind="stable")
        at, firsts, left = at[order], firsts[order], left[order]
        padded = np.append(packed, np.zeros(4, np.uint8)).astype(np.uint32)
        windows = (padded[:-3] << 16) | (padded[1:-2] << 8) | padded[2:-1]
        ids = np.zeros(int(counts.sum()), np.uint32)
        active = np.searchsorted(-left, -np.arange(BLOCK_IDS), "left")
        for step in range(BLOCK_IDS):
            n = active[step]
            if not n:
                break
            here = at[:n]
            bits = (windows[here >> 3] >> (8 - (here & 7)).astype(np.uint32)) & 0xFFFF
            ids[firsts[:n] + step] = self.table_ids[bits]
            at[:n] += self.table_sizes[bits]
        return ids
