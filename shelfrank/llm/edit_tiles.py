"""Find similar lines within a single tile of the edit-distance join.

Most tiles hold two or three lines, which are verified directly. Lines generated from one template can
fill whole tiles and pass every cheap filter, so they are partitioned recursively: the common prefix and
suffix are stripped and the remainder is segmented again, until few candidate pairs are left to verify.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from os.path import commonprefix

import numpy as np

from shelfrank.llm.edit_distance import within_edits

# Relative costs of filtering a pair, verifying a pair, and repartitioning a line.
FILTER_COST = 1
VERIFY_COST = 2000
PARTITION_COST = 6000
# Lines sampled per side to estimate the comparison cost, and lines compared per NumPy call.
SAMPLED_LINES, STRIP_LINES = 64, 16

# Odd multipliers that hash a character bigram to 64 bits.
BIGRAM_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# Pairs of (line index, part of the line that has not been matched yet).
Remainders = list[tuple[int, str]]


class EditTile:
    """Clusters ``lines`` within ``max_edits`` edits using union-find. Already connected pairs are skipped."""

    def __init__(self, lines: Sequence[str], max_edits: int) -> None:
        self.lines, self.max_edits = lines, max_edits
        self.sizes = np.array([len(line) for line in lines], np.int32)
        self.parities = np.array([_bigram_parity_signature(line) for line in lines])
        self.parent = list(range(len(lines)))
        self.spent = 0.0

    def join(self, indexed: Sequence[int], probing: Sequence[int]) -> None:
        """Connect each ``indexed`` line to every ``probing`` line within ``max_edits`` edits."""
        if indexed and probing:
            self._join(
                *(
                    [(line, self.lines[line]) for line in side]
                    for side in (indexed, probing)
                ),
                math.inf,
            )

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield ``(line, root)`` for each non-root line, where the root is the first line of its component."""
        return (
            (line, self._root(line))
            for line, parent in enumerate(self.parent)
            if parent != line
        )

    def _join(
        self, indexed: Remainders, probing: Remainders, outer_budget: float
    ) -> None:
        """Partition recursively, falling back to pairwise comparison once that would have been cheaper.

        Pairs are left unchecked only if ``outer_budget`` is exceeded, in which case a caller compares them itself.
        """
        left, right = ([line for line, _ in side] for side in (indexed, probing))
        if all(self._root(line) == self._root(left[0]) for line in chain(left, right)):
            return
        left, right = np.array(left), np.array(right)
        num_pairs = len(left) * len(right)
        partition_cost = PARTITION_COST * (len(left) + len(right))
        if partition_cost < num_pairs * VERIFY_COST and all(
            len(text) > self.max_edits for _, text in indexed
        ):
            samples = (
                side[:: 1 + len(side) // SAMPLED_LINES] for side in (left, right[::-1])
            )
            budget = self.spent + num_pairs * (
                FILTER_COST + VERIFY_COST * self._plausible(*samples).mean()
            )
            if self.spent + partition_cost < budget:
                self.spent += partition_cost
                for bucket in segment_buckets(indexed, probing, self.max_edits):
                    if self.spent <= min(budget, outer_budget):
                        self._join(*bucket, min(budget, outer_budget))
                if self.spent <= budget or self.spent > outer_budget:
                    return
        self._compare(left, right)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        self.spent += len(left) * len(right) * FILTER_COST + VERIFY_COST
        for start in range(0, len(left), STRIP_LINES):
            is_candidate = self._plausible(left[start : start + STRIP_LINES], right)
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(right))
            for left_line, right_line in zip(
                left[start + rows].tolist(), right[columns].tolist()
            ):
                roots = self._root(left_line), self._root(right_line)
                if roots[0] != roots[1]:
                    self.spent += VERIFY_COST
                    if within_edits(
                        self.lines[left_line], self.lines[right_line], self.max_edits
                    ):
                        self.parent[max(roots)] = min(roots)

    def _plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        signatures_close = (
            np.bitwise_count(self.parities[left, None] ^ self.parities[right])
            <= 4 * self.max_edits
        )
        return signatures_close & (
            np.abs(self.sizes[left, None] - self.sizes[right]) <= self.max_edits
        )

    def _root(self, line: int) -> int:
        parent = self.parent
        while parent[line] != line:
            parent[line] = parent[parent[line]]
            line = parent[line]
        return line


def segment_buckets(
    indexed: Remainders, probing: Remainders, max_edits: int
) -> list[tuple[Remainders, Remainders]]:
    """Bucket one side by length and segment, and probe with the other. The matched segment is removed from both."""
    texts = [text for _, text in (*indexed, *probing)]
    prefix_len = len(commonprefix(texts))
    suffix_len = len(commonprefix([text[prefix_len:][::-1] for text in texts]))

    buckets = defaultdict(lambda: ([], []))
    for line, text in indexed:
        trimmed = text[prefix_len : len(text) - suffix_len]
        for segment, start, end in _segments(len(trimmed), max_edits):
            buckets[len(trimmed), segment, trimmed[start:end]][0].append(
                (line, trimmed[:start] + trimmed[end:])
            )
    sizes = {size for size, _, _ in buckets}
    probes = {
        size: list(_probes(size, sizes, max_edits))
        for size in {len(text) - prefix_len - suffix_len for _, text in probing}
    }
    for line, text in probing:
        trimmed = text[prefix_len : len(text) - suffix_len]
        for size, segment, start, end in probes[len(trimmed)]:
            if bucket := buckets.get((size, segment, trimmed[start:end])):
                bucket[1].append((line, trimmed[:start] + trimmed[end:]))
    return [bucket for bucket in buckets.values() if bucket[1]]


def _segments(size: int, max_edits: int) -> list[tuple[int, int, int]]:
    """Return ``(index, start, end)`` per segment. A text no longer than ``max_edits`` has a single empty segment."""
    count = max_edits + 1
    return [
        (i, i * size // count, (i + 1) * size // count)
        for i in range(count if size >= count else 1)
    ]


def _probes(
    probe_size: int, indexed_sizes: set[int], max_edits: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the spans of a probe text that could match an indexed segment, with at most ``i`` edits before segment ``i``."""
    for size in sorted(
        indexed_sizes.intersection(
            range(probe_size - max_edits, probe_size + max_edits + 1)
        )
    ):
        for segment, start, end in _segments(size, max_edits):
            for shift in range(-segment, segment + 1):
                if (
                    abs(probe_size - size - shift) <= max_edits - segment
                    and -start <= shift <= probe_size - end
                ):
                    yield size, segment, start + shift, end + shift


def _bigram_parity_signature(line: str) -> np.uint64:
    """Compute a 64-bit signature in which each character bigram flips one bit. An edit changes at most four bits."""
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    bits = (
        code_points[:-1] * BIGRAM_HASH_MULTIPLIERS[0]
        + code_points[1:] * BIGRAM_HASH_MULTIPLIERS[1]
    ) >> np.uint64(58)
    return np.bitwise_xor.reduce(np.uint64(1) << bits)
