"""External-memory suffix array construction by induced sorting, with LCP array induction.

Implements SA-IS (Nong, Zhang and Chan, 2009) in the queue-based form of Bingmann, Fischer and
Osipov (2013). A suffix is L-type if it is larger than the next suffix and S-type otherwise. An
S-type suffix that follows an L-type suffix is *leftmost S-type* (LMS). Given the sorted LMS
suffixes, an ascending scan induces the order of the L-type suffixes, and a descending scan the
order of all suffixes. The LMS suffixes are sorted by recursing on a text at most half as long.

A scan pops blocks of (first symbol, position, LCP) tuples from a disk-backed priority queue and
pushes tuples for the preceding positions. LCP is the length of the longest common prefix with the
previous suffix. Text-sized arrays live in `ScratchSpace`, so a task holds only a few blocks in
memory. The text itself is memory-mapped.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wattledger.llm.spill import BandQueue, ScratchSpace

# Suffix positions, and the LCP of each suffix with the previous one.
Suffixes = tuple[np.ndarray, np.ndarray]

_NUM_FIELDS = 3


def build_suffix_array(
    text: np.ndarray, scratch: ScratchSpace = ScratchSpace()
) -> Suffixes:
    """Return the suffix and LCP arrays of a text of 16-bit symbols that ends in its only zero."""
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int32)
    alphabet_size = int(text.max()) + 1
    counts = sum(
        np.bincount(text[chunk], minlength=alphabet_size)
        for chunk in scratch.blocks(len(text))
    )
    ranks = np.arange(0, len(text), _band_size(len(text), scratch))
    return _RecursionLevel(
        text, alphabet_size, np.searchsorted(np.cumsum(counts), ranks, "right"), scratch
    ).sort()


class _ScanBlock(NamedTuple):
    """A block of scan output.

    `induced` flags suffixes of the type the scan induces; `leftmost` flags the first of each run.
    """

    position: np.ndarray
    common: np.ndarray
    induced: np.ndarray
    leftmost: np.ndarray

    def only(self, mask: np.ndarray) -> Suffixes:
        indices = np.flatnonzero(mask)
        return self.position[indices], self.common[indices]


class _RecursionLevel:
    """One SA-IS recursion level, its alphabet partitioned into bands at evenly spaced `splitters`.

    A band either holds a single symbol and is streamed, or is small enough to sort in memory.
    """

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        splitters: np.ndarray,
        scratch: ScratchSpace,
    ) -> None:
        self._text = text
        self._symbols = alphabet_size
        self._scratch = scratch
        self._index = np.int32 if len(text) < 2**31 else np.int64
        frequent_symbols = splitters[1:][splitters[1:] == splitters[:-1]]
        self._bounds = np.unique(
            [*splitters, *(frequent_symbols + 1), alphabet_size]
        ).astype(self._index)

    def sort(self) -> Suffixes:
        lms_positions = self._scratch.concatenate(
            self._leftmost_positions(), self._index
        )
        seeds = self._sorted_leftmost(lms_positions, *self._sort_reduced(lms_positions))
        ascending_scan = self._scan(seeds, descending=False, measure=True)
        l_suffixes = self._backwards(
            block.only(block.induced) for block in ascending_scan
        )
        descending_scan = self._scan(l_suffixes, descending=True, measure=True)
        return self._reverse(
            (block.position, block.common) for block in descending_scan
        )

    def _leftmost_positions(self) -> Iterator[np.ndarray]:
        """Yield LMS positions: each decrease whose next change is an increase, and the sentinel."""
        positions = np.empty(0, np.int64)
        is_decrease = np.empty(0, bool)
        for chunk in self._scratch.blocks(len(self._text), first=1):
            current = self._text[chunk]
            previous = self._text[chunk.start - 1 : chunk.stop - 1]
            changes = np.flatnonzero(current != previous)
            positions = np.append(positions[-1:], changes + chunk.start)
            is_decrease = np.append(is_decrease[-1:], (current < previous)[changes])
            yield positions[np.flatnonzero(is_decrease[:-1] & ~is_decrease[1:])]
        yield positions[-1:]

    def _sorted_leftmost(
        self, lms_positions: np.ndarray, order: np.ndarray, reduced_lcp: np.ndarray
    ) -> Iterator[Suffixes]:
        """Map the reduced text's suffix and LCP arrays back to positions and LCPs in this text."""
        yield lms_positions[-1:], np.zeros(1, self._index)
        for chunk in self._scratch.blocks(len(order), first=1):
            positions = lms_positions.take(order[chunk])
            tail_starts = lms_positions.take(order[chunk] + reduced_lcp[chunk])
            prev_tail_starts = lms_positions.take(
                order[chunk.start - 1 : chunk.stop - 1] + reduced_lcp[chunk]
            )
            yield positions, tail_starts - positions + self._compare(
                tail_starts, prev_tail_starts
            )

    def _sort_reduced(self, lms_positions: np.ndarray) -> Suffixes:
        """Name each LMS substring by its rank, then suffix-sort the resulting reduced text."""
        scratch = self._scratch
        num_lms = len(lms_positions)
        order = self._sort_substrings(lms_positions)
        reduced_text = scratch.zeros(num_lms, self._index)
        max_rank = 0
        band_size = _band_size(num_lms, scratch)
        splitters = [0]
        for chunk in scratch.blocks(num_lms, first=1):
            lms_indices = order[chunk.start - 1 : chunk.stop]
            starts = lms_positions.take(lms_indices)
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
            matches_prev = (
                self._compare(starts[1:], starts[:-1], lengths[1:]) >= lengths[1:]
            )
            ranks = max_rank + np.cumsum(~matches_prev | (lengths[1:] != lengths[:-1]))
            reduced_text[lms_indices[1:]], max_rank = ranks, int(ranks[-1])
            splitters.extend(ranks[-chunk.start % band_size :: band_size])
        if max_rank == num_lms - 1:
            return order, scratch.zeros(num_lms, self._index)
        del order, lms_indices
        return _RecursionLevel(
            reduced_text, max_rank + 1, np.array(splitters), scratch
        ).sort()

    def _sort_substrings(self, lms_positions: np.ndarray) -> np.ndarray:
        """Return LMS substring indices in sorted order. Inducing from unsorted seeds suffices."""
        scratch = self._scratch
        unsorted_blocks = (
            lms_positions[chunk] for chunk in scratch.blocks(len(lms_positions))
        )
        seeds = (
            (pos[_stable_argsort(self._text.take(pos))], np.zeros_like(pos))
            for pos in unsorted_blocks
        )
        for descending in (False, True):
            scan = self._scan(seeds, descending, measure=False)
            seeds = self._backwards(block.only(block.leftmost) for block in scan)
        index_lookup = scratch.zeros(len(self._text) // 2 + 1, self._index)
        for chunk in scratch.blocks(len(lms_positions)):
            index_lookup[lms_positions[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
        return scratch.concatenate(
            (index_lookup.take(pos >> 1) for pos, _ in seeds), self._index
        )

    def _scan(
        self, seeds: Iterable[Suffixes], descending: bool, measure: bool
    ) -> Iterator[_ScanBlock]:
        """Merge the sorted `seeds` with all suffixes they induce, computing LCPs if `measure` is set.

        A descending scan is an ascending scan over the reversed alphabet. For two tuples with the
        same symbol induced from the same block, the LCP is one plus the minimum LCP between their
        sources. Other adjacent tuples get a placeholder LCP of zero and are then compared directly.
        """
        bounds = self._symbols - self._bounds[::-1] if descending else self._bounds
        seed_queue, induced_queue = (
            BandQueue(bounds, _NUM_FIELDS, self._scratch) for _ in range(2)
        )
        with closing(seed_queue), closing(induced_queue):
            for positions, lcp in seeds:
                seed_queue.push(
                    np.stack([self._read(positions, descending), positions, lcp])
                )
            last_tuple = np.full((_NUM_FIELDS, 1), -1, self._index)
            for band, (low, high) in enumerate(pairwise(bounds.tolist())):
                if high - low == 1:
                    blocks = self._stream_band(induced_queue, seed_queue, band)
                else:
                    blocks = self._sort_band(
                        induced_queue.pop(band), seed_queue.pop(band), high, descending
                    )
                for tuples, is_induced in blocks:
                    if measure:
                        self._measure_seams(tuples, last_tuple)
                    (symbols, positions, lcp), last_tuple = tuples, tuples[:, -1:]
                    prev_symbols = self._read(positions - 1, descending)
                    should_induce = (
                        prev_symbols + is_induced > symbols
                        if high - low == 1
                        else prev_symbols >= high
                    )
                    induced_queue.push(
                        _induce_predecessors(
                            prev_symbols, positions, lcp, should_induce, measure
                        )
                    )
                    yield _ScanBlock(
                        positions,
                        lcp,
                        is_induced,
                        is_induced & (prev_symbols < symbols),
                    )

    def _stream_band(
        self, induced_queue: BandQueue, seed_queue: BandQueue, band: int
    ) -> Iterator[tuple]:
        for queue in (induced_queue, seed_queue):
            while (tuples := queue.pop(band, self._scratch.block)).size:
                yield tuples, np.full(tuples.shape[1], queue is induced_queue)

    def _sort_band(
        self, queued: np.ndarray, seeds: np.ndarray, high: int, descending: bool
    ) -> Iterator[tuple]:
        """Sort a multi-symbol band in memory, including the suffixes induced within the band.

        For a given symbol, those suffixes sort after the queued tuples and before the seeds.
        """
        batches = [np.hstack([queued, seeds])]
        num_initial = total = batches[0].shape[1]
        is_induced = np.arange(num_initial) < queued.shape[1]
        sources = [np.arange(num_initial)]
        while batches[-1].size:
            symbols, positions, _ = batches[-1]
            prev_symbols = self._read(positions - 1, descending)
            in_band = np.flatnonzero(
                (prev_symbols + is_induced > symbols) & (prev_symbols < high)
            )
            placeholder_lcp = np.zeros(len(in_band), self._index)
            batches.append(
                np.array(
                    [prev_symbols[in_band], positions[in_band] - 1, placeholder_lcp]
                )
            )
            sources.append(in_band + total - len(symbols))
            is_induced, total = True, total + len(in_band)
        if total:
            tuples = np.hstack(batches)
            priority = np.repeat(
                [0, 2, 1], [queued.shape[1], seeds.shape[1], total - num_initial]
            )
            order = _sort_by_key_and_source(
                np.int64(3) * tuples[0] + priority, np.concatenate(sources), num_initial
            )
            yield tuples.take(order, axis=1), priority[order] < 2

    def _measure_seams(self, tuples: np.ndarray, last_tuple: np.ndarray) -> None:
        symbols, positions, lcp = tuples
        prev_tuples = np.hstack([last_tuple[:2], tuples[:2, :-1]])
        unresolved = np.flatnonzero((lcp == 0) & (symbols == prev_tuples[0]))
        lcp[unresolved] = 1 + self._compare(
            positions[unresolved] + 1, prev_tuples[1][unresolved] + 1
        )

    def _compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        stop_lengths: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by comparing windows of growing width."""
        lcp = np.zeros(len(left), self._index)
        pending = np.arange(len(left))
        num_compared = 0
        width = 1
        while len(pending):
            offsets = np.arange(num_compared, num_compared + width)[:, None]
            left_symbols = self._text.take(left[pending] + offsets, mode="clip")
            right_symbols = self._text.take(right[pending] + offsets, mode="clip")
            num_compared += width
            lcp[pending] = num_matched = np.maximum(
                (left_symbols == right_symbols) * num_compared, offsets
            ).min(axis=0)
            unfinished = num_matched == num_compared
            if stop_lengths is not None:
                unfinished &= stop_lengths[pending] > num_compared
            pending = pending.compress(unfinished)
            width = min(3 * width, self._scratch.block // (len(pending) + 1) + 1)
        return lcp

    def _read(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        """Read the symbols at `positions`, reversing the alphabet if `descending`.

        Position -1 wraps to the zero sentinel, so a descending scan induces it last.
        """
        symbols = self._text.take(positions).astype(self._index, copy=False)
        return self._symbols - 1 - symbols if descending else symbols

    def _reverse(self, blocks: Iterable[Suffixes]) -> Suffixes:
        """Materialize a scan in reverse order, shifting each LCP to the other suffix of its pair."""
        start = size = len(self._text)
        suffix_array, lcp_array = (
            self._scratch.zeros(size + 1, self._index) for _ in range(2)
        )
        for positions, lcp in blocks:
            start, end = start - len(positions), start
            suffix_array[start:end], lcp_array[start + 1 : end + 1] = (
                positions[::-1],
                lcp[::-1],
            )
        suffix_array[start] %= size
        return suffix_array[start:size], lcp_array[start:size]

    def _backwards(self, blocks: Iterable[Suffixes]) -> Iterator[Suffixes]:
        positions, lcp = self._reverse(blocks)
        for chunk in self._scratch.blocks(len(positions)):
            yield positions[chunk].copy(), lcp[chunk].copy()


def _band_size(text_length: int, scratch: ScratchSpace) -> int:
    """Return the target band size, reduced for short texts to limit induction within a band."""
    return min(scratch.block, text_length // 16 + 1)


def _induce_predecessors(
    prev_symbols: np.ndarray,
    positions: np.ndarray,
    lcp: np.ndarray,
    should_induce: np.ndarray,
    measure: bool,
) -> np.ndarray:
    """Return the tuples induced by a scanned block, sorted by symbol."""
    sources = np.flatnonzero(should_induce)
    sources = sources[_stable_argsort(prev_symbols[sources])]
    symbols = prev_symbols[sources]
    induced_lcp = np.zeros_like(symbols)
    if measure:
        ties = np.flatnonzero(symbols[1:] == symbols[:-1])
        induced_lcp[ties + 1] = 1 + _range_minima(
            lcp, sources[ties] + 1, sources[ties + 1] + 1
        )
    return np.array([symbols, positions[sources] - 1, induced_lcp])


def _sort_by_key_and_source(
    keys: np.ndarray, sources: np.ndarray, num_initial: int
) -> np.ndarray:
    """Argsort by key, breaking ties stably for the first `num_initial` entries, else by source rank.

    Sources may themselves be tied, so pointer doubling is applied until no ties remain.
    """
    order = _stable_argsort(keys)
    if len(keys) - num_initial < 2:
        return order
    rank = np.empty_like(order)
    rank[order] = np.arange(len(keys))
    tied = order[order >= num_initial]
    rank[tied] = rank[tied][_run_starts(keys[tied])]
    while len(tied):
        rank_pairs = rank[tied] * len(keys) + rank[sources[tied]]
        pair_order = np.argsort(rank_pairs)
        tied = tied[pair_order]
        run_starts = _run_starts(rank_pairs[pair_order])
        rank[tied] += run_starts - _run_starts(rank[tied])
        sources[tied] = sources[sources[tied]]
        tied = tied[np.bincount(run_starts)[run_starts] > 1]
    order[rank] = np.arange(len(keys))
    return order


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values."""
    starts = np.arange(len(values))
    starts[1:] *= values[1:] != values[:-1]
    return np.maximum.accumulate(starts)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Sorting keys bit-packed with their indices is several times faster."""
    index_bits = len(keys).bit_length()
    dtype = (
        np.int32
        if int(keys.max(initial=0)).bit_length() + index_bits < 32
        else np.int64
    )
    packed = keys.astype(dtype) << index_bits | np.arange(len(keys), dtype=dtype)
    packed.sort()
    return (packed & ((1 << index_bits) - 1)).astype(np.intp, copy=False)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each `values[start:end]`, building a sparse table level by level."""
    minima, lengths = values[starts], ends - starts
    pending, width = np.flatnonzero(lengths > 1), 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[ends[pending] - width]
        )
        pending = pending.compress(lengths[pending] > 2 * width)
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
