"""Task-local arrays and a priority queue that spill to disk as they grow.

Spill files are anonymous temporary files, so they are cleaned up even if the task fails.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class ScratchSpace:
    """Scratch storage that spills data larger than `memory_bytes` to `folder`.

    Without a `folder`, data stays in memory. It is processed in blocks of about `block` elements.
    """

    folder: str | None = None
    memory_bytes: int = 16 << 20
    block: int = 1 << 16

    def overflows(self, num_bytes: int) -> bool:
        """Return whether data of this size should spill to disk."""
        return self.folder is not None and num_bytes > self.memory_bytes

    def blocks(self, count: int, first: int = 0) -> Iterator[slice]:
        """Return block-sized slices covering the index range [`first`, `count`)."""
        return (
            slice(i, min(i + self.block, count))
            for i in range(first, count, self.block)
        )

    def zeros(self, count: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a writable array of zeros, memory-mapped if it needs to spill."""
        if not self.overflows(count * np.dtype(dtype).itemsize):
            return np.zeros(count, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))

    def concatenate(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate chunks into a read-only array, memory-mapped if it needs to spill."""
        max_size = self.memory_bytes if self.folder else 0
        with tempfile.SpooledTemporaryFile(max_size, dir=self.folder) as file:
            for chunk in chunks:
                file.write(chunk.astype(dtype).tobytes())
            num_bytes = file.tell()
            file.seek(0)
            if self.overflows(num_bytes):
                return np.asarray(np.memmap(file, dtype, "r"))
            return np.frombuffer(file.read(), dtype)


class BandQueue:
    """A monotone priority queue of tuples, consumed in ascending order of priority.

    Tuples are stored as array columns, with the priority in the first row. `bounds` partitions the
    priorities into FIFO bands. When the buffered tuples exceed the memory limit, each band's buffer
    is appended to the spill file as one run.
    """

    def __init__(
        self, bounds: np.ndarray, num_fields: int, scratch: ScratchSpace
    ) -> None:
        self._bounds, self._scratch = bounds, scratch
        self._nothing = np.empty((num_fields, 0), bounds.dtype)
        self._held = [[] for _ in bounds]
        self._spilled = [[] for _ in bounds]
        self._held_bytes = 0
        self._file = None

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by priority."""
        offsets = np.searchsorted(tuples[0], self._bounds).tolist()
        for buffer, start, end in zip(self._held, offsets, offsets[1:]):
            if start < end:
                buffer.append(tuples[:, start:end].copy())
        self._held_bytes += tuples.nbytes
        if self._scratch.overflows(self._held_bytes):
            self._spill()

    def pop(self, band: int, min_count: float = np.inf) -> np.ndarray:
        """Dequeue a band's oldest runs until `min_count` tuples are read or the band is empty."""
        runs, count = [self._nothing], 0
        while count < min_count and (self._spilled[band] or self._held[band]):
            runs.append(self._next_run(band))
            count += runs[-1].shape[1]
        return np.concatenate(runs, axis=1)

    def close(self) -> None:
        """Close the spill file to release its disk space."""
        if self._file:
            self._file.close()

    def _next_run(self, band: int) -> np.ndarray:
        if not self._spilled[band]:
            self._held_bytes -= self._held[band][0].nbytes
            return self._held[band].pop(0)
        offset, num_bytes = self._spilled[band].pop(0)
        self._file.seek(offset)
        run = np.frombuffer(self._file.read(num_bytes), self._nothing.dtype)
        return run.reshape(len(self._nothing), -1)

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile(dir=self._scratch.folder)
        self._file.seek(0, os.SEEK_END)
        for buffer, spilled_runs in zip(self._held, self._spilled):
            if buffer:
                run = np.concatenate(buffer, axis=1)
                spilled_runs.append((self._file.tell(), run.nbytes))
                self._file.write(run.tobytes())
                buffer.clear()
        self._held_bytes = 0
