"""Suffix array construction for one shard using external-memory induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory"
(2013). A suffix is *S-type* (``rising``) if it is smaller than the next one and *L-type* otherwise.
An *LMS* suffix (``valleys``) is an S-type suffix preceded by an L-type one. LMS suffixes are sorted
by recursing on a text of at most half the length. Two passes over a priority queue then induce the
order of all other suffixes, along with the longest common prefix (LCP) of adjacent suffixes.

Queue entries are popped and pushed in batches so that NumPy can vectorize the work. Every array
that grows with the shard comes from an ``ArrayAllocator`` and is processed block by block.
"""

import os
import tempfile
from dataclasses import dataclass

import numpy as np

MAX_DEPTH = np.iinfo(np.uint16).max - 2


@dataclass
class ArrayAllocator:
    """Allocates arrays in memory within the ``memory_bytes`` budget and spills the rest to disk.

    Spill files are anonymous files in Spark's local directory, so they do not outlive the task.
    """

    memory_bytes: int
    block: int = 1 << 16
    spilled_bytes: int = 0

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array."""
        nbytes = length * np.dtype(dtype).itemsize
        if nbytes <= self.memory_bytes:
            self.memory_bytes -= nbytes
            return np.zeros(length, dtype)
        self.spilled_bytes += nbytes
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        with tempfile.TemporaryFile(dir=spill_dir) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=(length,)))

    def blocks(self, start: int, stop: int) -> list[tuple[int, int]]:
        """Split a range into blocks and return their half-open bounds."""
        return [
            (low, min(low + self.block, stop)) for low in range(start, stop, self.block)
        ]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, depth: int, allocator: ArrayAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, with LCP values capped at ``depth``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint16)
    level = _RecursionLevel(text, alphabet_size, depth, allocator)
    ranks, n_ranks = level.name_valleys()
    if n_ranks < len(ranks):
        order, reduced_lcp = sort_suffixes(ranks, n_ranks, (depth + 1) // 2, allocator)
    else:
        order = allocator.zeros(n_ranks, ranks.dtype)
        reduced_lcp = allocator.zeros(n_ranks, np.uint16)
        for low, high in allocator.blocks(0, n_ranks):
            order[ranks[low:high]] = np.arange(low, high)
    return level.induce_from(order, reduced_lcp)


class SuffixQueue:
    """A monotone priority queue of (position, LCP) entries, with FIFO order on ties.

    The number of entries per priority is known in advance, so each priority has a fixed bucket of
    slots from its start to its stop. Pushes append to a bucket, and pops read the slots in order.
    """

    def __init__(self, positions, lcp, starts, stops, allocator: ArrayAllocator):
        self.positions = positions
        self.prefixes = lcp
        self.starts = starts
        self.stops = stops
        self.tails = allocator.zeros(len(starts), starts.dtype)
        self.tails[:] = starts
        self.block = allocator.block
        self.head = 0
        self.awaited = 0

    def push(self, priorities, counts, positions, lcp=None) -> None:
        """Append ``counts`` entries to the bucket of each of the distinct ``priorities``."""
        tails = self.tails[priorities] + counts
        slots = (tails - counts.cumsum()).repeat(counts) + np.arange(len(positions))
        self.tails[priorities] = tails
        self.positions[slots] = positions
        if lcp is not None:
            self.prefixes[slots] = lcp

    def pop(self) -> slice:
        """Pop a batch of the smallest entries that no later push can precede; return its slots."""
        end = len(self.positions)
        while self.awaited < len(self.tails):
            window = slice(self.awaited, self.awaited + 2048)
            unfilled = self.tails[window] != self.stops[window]
            first_unfilled = int(unfilled.argmax())
            if unfilled[first_unfilled]:
                self.awaited += first_unfilled
                end = int(self.tails[self.awaited])
                break
            self.awaited += len(unfilled)
        start, self.head = self.head, min(end, self.head + self.block)
        return slice(start, self.head)

    def owed_by(self, popped: slice) -> int:
        """Count the entries in the popped batch's bucket that only that batch can induce."""
        priority = self.awaited
        if priority == len(self.tails) or popped.start < self.starts[priority]:
            return 0
        return (
            int(self.stops[priority]) - popped.stop
            if popped.stop == self.tails[priority]
            else 0
        )


class _LcpTracker:
    """Induces LCP values as 1 + the minimum LCP popped between consecutive pushes to a bucket."""

    def __init__(self, queue: SuffixQueue, depth: int, allocator: ArrayAllocator):
        self.queue, self.depth = queue, depth
        self.since = allocator.zeros(len(queue.starts), queue.starts.dtype)
        self.last_at_most = np.full(depth + 1, -1)

    def induce(self, popped: slice, sources, priorities, offsets, counts) -> np.ndarray:
        """Return the LCPs of the entries induced from ``sources``, grouped by priority."""
        popped_lcp = np.append(self.queue.prefixes[popped], np.uint16(0))
        min_lcp = np.empty(len(sources), np.int64)
        if len(sources):
            min_lcp[1:] = np.minimum.reduceat(popped_lcp, sources + 1)[:-1]
            range_starts = self.since[priorities]
            prior_min = np.where(
                range_starts > 0, self.last_at_most.searchsorted(range_starts), -1
            )
            min_lcp[offsets] = np.minimum(
                prior_min, np.minimum.accumulate(popped_lcp)[sources[offsets]]
            )
            self.since[priorities] = popped.start + 1 + sources[offsets + counts - 1]
        np.maximum.at(
            self.last_at_most, popped_lcp[:-1], np.arange(popped.start, popped.stop)
        )
        np.maximum.accumulate(self.last_at_most, out=self.last_at_most)
        return np.minimum(min_lcp + 1, self.depth)


class _RecursionLevel:
    """One recursion level. A suffix's bucket key is twice its first symbol, plus 1 if S-type."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        depth: int,
        allocator: ArrayAllocator,
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.depth = depth
        self.space = allocator
        self.index = np.int32 if len(text) < 2**30 else np.int64
        self.keys = self._classify()
        self.repeats, self.longest_run, self.bounds = self._count_keys()
        self.valleys = self._find_valleys()
        self.positions = allocator.zeros(len(text), self.index)
        self.prefixes = allocator.zeros(len(text) + 1, np.uint16)

    def _classify(self) -> np.ndarray:
        keys = self.space.zeros(
            len(self.text), np.uint16 if self.alphabet < 2**15 else self.index
        )
        keys[-1] = 1
        for low, high in reversed(self.space.blocks(0, len(keys) - 1)):
            symbols = self.text[low:high]
            next_symbols = self.text[low + 1 : high + 1]
            is_s_type = np.append(symbols < next_symbols, bool(keys[high] & 1))
            change_idx = np.where(
                symbols != next_symbols, np.arange(high - low), high - low
            )
            next_change = np.minimum.accumulate(change_idx[::-1])[::-1]
            keys[low:high] = 2 * symbols.astype(keys.dtype) + is_s_type[next_change]
        return keys

    def _count_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's offset in its run, and each key's longest run and bucket bounds."""
        keys, allocator = self.keys, self.space
        run_offsets = allocator.zeros(len(keys), self.index)
        longest_run = allocator.zeros(2 * self.alphabet, self.index)
        bounds = allocator.zeros(2 * self.alphabet + 1, self.index)
        for low, high in allocator.blocks(0, len(keys)):
            block_keys = keys[low:high]
            positions = np.arange(low, high, dtype=self.index)
            is_run_start = block_keys != np.append(keys[low - 1], block_keys[:-1])
            run_start = np.where(
                is_run_start, positions, low - 1 - run_offsets[low - 1]
            )
            run_offsets[low:high] = positions - np.maximum.accumulate(run_start)
            np.maximum.at(
                longest_run,
                block_keys,
                np.minimum(run_offsets[low:high] + 1, self.depth),
            )
            np.add.at(bounds[1:], block_keys, self.index(1))
        for low, high in allocator.blocks(1, len(bounds)):
            bounds[low:high] = bounds[low - 1] + bounds[low:high].cumsum()
        return run_offsets, longest_run, bounds

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[self.keys[positions] & 1 > self.keys[positions - 1] & 1]

    def _find_valleys(self) -> np.ndarray:
        lms_positions = self.space.zeros(len(self.text) // 2, self.index)
        count = 0
        for low, high in self.space.blocks(0, len(self.text)):
            block_lms = self._valleys_among(np.arange(low, high))
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms_positions[:count]

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        lms_positions = self.valleys
        allocator = self.space
        lms_lookup = allocator.zeros(len(self.text) // 2 + 1, self.index)
        seed_queue = self._seed_queue()
        for low, high in allocator.blocks(0, len(lms_positions)):
            lms_lookup[lms_positions[low:high] // 2] = np.arange(low, high)
            order, symbols, _, counts = _group_values(
                self.text[lms_positions[low:high]]
            )
            seed_queue.push(symbols, counts, lms_positions[low:high][order])
        self._sweep(rising=False, with_prefixes=False)
        self._sweep(rising=True, with_prefixes=False)

        ranks = allocator.zeros(len(lms_positions), self.index)
        last_rank = 0
        prev_start = lms_positions[-1]
        for low, high in allocator.blocks(1, len(self.text)):
            starts = np.append(
                prev_start, self._valleys_among(self.positions[low:high])
            )
            lms_idx = lms_lookup[starts // 2]
            lengths = (
                lms_positions[np.minimum(lms_idx + 1, len(lms_positions) - 1)]
                - starts
                + 1
            )
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            differs = self._compare(starts[:-1], starts[1:], limits) < lengths[1:]
            ranks[lms_idx[1:]] = last_rank + differs.cumsum()
            last_rank = last_rank + int(differs.sum())
            prev_start = starts[-1]
        return ranks, last_rank + 1

    def induce_from(self, lms_order, reduced_lcp) -> tuple[np.ndarray, np.ndarray]:
        """Induce the full suffix and LCP arrays from those of the reduced text."""
        lms_positions = self.valleys
        longest_l_run = self.longest_run[::2]
        longest_s_run = self.longest_run[1::2]
        # Slots without an LMS suffix must not induce anything or lower an LCP minimum.
        self.positions[:], self.prefixes[:] = 0, self.depth
        seed_queue = self._seed_queue()
        for low, high in self.space.blocks(0, len(lms_order)):
            lms_idx = lms_order[low:high]
            n_shared = reduced_lcp[low:high]
            prev_idx = np.append(lms_order[low - 1], lms_idx[:-1])
            starts = lms_positions[lms_idx]
            ends = lms_positions[lms_idx + n_shared]
            lcp = np.minimum(ends - starts, self.depth)
            lcp += self._compare(
                lms_positions[prev_idx + n_shared], ends, self.depth - lcp
            )
            # A symbol's first LMS suffix follows the L-type suffix with that symbol's longest run.
            first_lms = starts[lcp == 0]
            run_lengths = 1 + self._compare(first_lms, first_lms + 1, self.depth)
            lcp[lcp == 0] = np.minimum(run_lengths, longest_l_run[self.text[first_lms]])
            _, symbols, _, counts = _group_values(self.text[starts])
            seed_queue.push(symbols, counts, starts, lcp)
        self._sweep(rising=False, with_prefixes=True)
        for low, high in self.space.blocks(0, self.alphabet):
            s_bucket_starts = self.bounds[1::2][low:high]
            self.prefixes[s_bucket_starts] = np.minimum(
                longest_l_run[low:high], longest_s_run[low:high]
            )
        self._sweep(rising=True, with_prefixes=True)
        self.positions[0] = len(self.text) - 1
        return self.positions, self.prefixes[:-1]

    def _seed_queue(self) -> SuffixQueue:
        starts = self.bounds[1::2]
        stops = self.bounds[2::2]
        return SuffixQueue(self.positions, self.prefixes, starts, stops, self.space)

    def _sweep_queue(self, rising: bool) -> SuffixQueue:
        """Build the queue for one pass: ascending for L-type suffixes, descending for S-type."""
        positions = self.positions
        lcp = self.prefixes
        bounds = self.bounds
        if rising:
            reversed_bounds = self.space.zeros(len(bounds), self.index)
            bounds = np.subtract(len(positions), bounds[::-1], out=reversed_bounds)
            positions, lcp = positions[::-1], lcp[::-1]
        return SuffixQueue(positions, lcp, bounds[:-1:2], bounds[1::2], self.space)

    def _sweep(self, rising: bool, with_prefixes: bool) -> None:
        """Pop every suffix and push its predecessor in the text if it has the type being induced."""
        queue = self._sweep_queue(rising)
        unrolled_key = -1
        tracker = _LcpTracker(queue, self.depth, self.space) if with_prefixes else None
        while queue.head < len(self.text):
            popped = queue.pop()
            predecessors = queue.positions[popped].astype(np.int64) - 1
            if 4 * len(predecessors) <= queue.owed_by(popped) <= self.space.block:
                unrolled_key = int(self.keys[predecessors[0] + 1])
                self._unroll_runs(queue, predecessors + 1, with_prefixes)
            keys = self.keys[predecessors]
            (sources,) = ((keys & 1 == rising) & (keys != unrolled_key)).nonzero()
            symbols = keys[sources] >> 1
            order, priorities, offsets, counts = _group_values(
                self.alphabet - 1 - symbols if rising else symbols
            )
            sources = sources[order]
            lcp = tracker and tracker.induce(
                popped, sources, priorities, offsets, counts
            )
            queue.push(priorities, counts, predecessors[sources], lcp)

    def _unroll_runs(
        self, queue: SuffixQueue, run_ends: np.ndarray, with_prefixes: bool
    ) -> None:
        """Push entire runs of a repeated symbol in one batch to avoid one pop per repetition."""
        repeats = self.repeats[run_ends]
        steps = (
            np.arange(repeats.sum()) + 1 - (repeats.cumsum() - repeats).repeat(repeats)
        )
        positions = (run_ends.repeat(repeats) - steps)[steps.argsort(kind="stable")]
        prev_positions = np.append(run_ends[-1], positions[:-1])
        lcp = (
            self._compare(prev_positions, positions, self.depth)
            if with_prefixes
            else None
        )
        queue.push([queue.awaited], np.array([len(positions)]), positions, lcp)

    def _compare(self, left: np.ndarray, right: np.ndarray, limit) -> np.ndarray:
        """Return the LCP of each suffix pair, up to ``limit``, comparing in growing windows."""
        limit = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcp, (active,), width = (
            np.zeros(len(left), self.index),
            (limit > 0).nonzero(),
            2,
        )
        while len(active):
            width = max(1, min(2 * width, 4 * self.space.block // len(active)))
            offsets = lcp[active] + np.arange(width)[:, None]
            is_equal = self.text.take(
                left[active] + offsets, mode="clip"
            ) == self.text.take(right[active] + offsets, mode="clip")
            n_matched = np.where(
                is_equal, width, np.arange(width, dtype=self.index)[:, None]
            ).min(axis=0)
            lcp[active] += n_matched
            active = active[(n_matched == width) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)


def _group_values(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order, the distinct values, and each group's offset and count."""
    order = values.argsort(kind="stable")
    values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    offsets = boundaries[:-1]
    return order, values[offsets].astype(np.int64), offsets, boundaries[1:] - offsets
