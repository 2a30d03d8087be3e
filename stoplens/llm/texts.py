"""Words, lines and n-grams of many texts at once, as numpy arrays.

Tasks receive texts as Arrow batches. ``text_blocks`` cuts a batch into blocks
of a bounded number of bytes (a longer text is a block of its own), and
``TextBlock`` finds the words, lines and rolling hashes of a whole block in a
few array operations, straight on the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# A word is a run of anything but space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def bound_batches(spark: SparkSession, size: str = "16m") -> None:
    """Limit the bytes of an Arrow batch, unless the session already does.

    Spark limits batches by rows alone, which a run of very long texts would
    turn into more memory than a Python worker has.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key).lower().rstrip("b") in ("-1", str(2**31 - 1)):
        spark.conf.set(key, size)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, giving back to the system after each what Arrow holds but no longer uses.

    A Python worker stays for later tasks, beside an executor that needs the memory.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64, for i below n."""
    base = np.full(n, _BASE, np.uint64)
    back = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    base[0] = back[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(back)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that their order is random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBlock:
    """Texts side by side in one byte array; text i is data[bounds[i]:bounds[i + 1]]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False, between: np.ndarray = _SPACE,
                 size: int = BLOCK_BYTES):
        self.size = size
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds
        inside = ~between[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = bounds[1:] > bounds[:-1]
        before[bounds[:-1][filled]] = False
        after[bounds[1:][filled] - 1] = False
        self.inside = inside
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        # Words of text i are those from first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit rolling hash of each span's bytes, equal for equal bytes."""
        if not hasattr(self, "_sums"):
            size = 1 << max(self.size, len(self.data)).bit_length()
            power, self._back = _powers(size)
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * power[: len(self.data)], out=self._sums[1:])
        found = (self._sums[ends] - self._sums[starts]) * self._back[starts]
        return mix(found + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n hashed words from each position on (the last n - 1 have none)."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def text_blocks(batch: pa.RecordBatch, column: str, lower: bool = False, size: int = BLOCK_BYTES,
                between: np.ndarray = _SPACE) -> Iterator[tuple[int, int, TextBlock]]:
    """Blocks (from row, to row, texts) of one batch; a null text is empty.

    ``between`` tells for each byte whether it separates words. Reading a block
    takes about 40 times its ``size``, which only a single longer text exceeds.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        to = min(to, len(texts))
        yield at, to, TextBlock(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], lower, between, size)
        at = to
