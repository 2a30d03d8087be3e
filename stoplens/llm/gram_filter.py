"""Which n-grams of a corpus occur often enough, as a filter of a fixed size.

N-grams are 64-bit hashes here. Tasks count them batch by batch and send one row
for each bucket, a range of hashes, with the counts side by side in a few bytes
each. So neither the rows nor the filter grow with how common an n-gram is: the
most common one of all is a single entry of each batch. The filter may let a few
others pass, so its users count or compare what passes once more, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**27 bits are 16 MB, whatever the size of the corpus.
FILTER_BITS = 27
BUCKET_BYTES = 8_000_000


def bucket_bits(texts: DataFrame, column: str = "text") -> int:
    """How many leading bits of a hash name its bucket, for buckets of about BUCKET_BYTES of text."""
    size = texts.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return min(24, max(5, math.ceil(math.log2(size / BUCKET_BYTES + 1))))


def planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values that the binary column ``packed`` holds."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(b, np.uint8).reshape(width, -1).T for b in packed.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def by_bucket(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket of the sorted ``keys``, with the packed values of each column."""
    names, at = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    ends = np.append(at[1:], len(keys))[: len(at)]
    packed = [pa.array([planes(x[a:b]) for a, b in zip(at, ends, strict=True)], pa.binary()) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), *packed], ["bucket", *columns])


def firsts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def common_grams(texts: DataFrame, grams: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | bool]],
                 least: int, bits: int) -> np.ndarray:
    """A filter of the n-grams that occur ``least`` times or more, and at least once marked.

    ``grams`` returns the hashes of a batch's n-grams and which of them are marked.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marked = grams(batch)
            # The last bit is the mark, so a marked one is the last of its equals.
            keys = np.sort(keys & ~np.uint64(1) | np.asarray(marked).astype(np.uint64))
            at = firsts(keys >> np.uint64(1))
            ends = np.append(at[1:], len(keys))[: len(at)]
            keys = keys[ends - 1]
            short = (keys >> np.uint64(32 - bits)).astype(np.uint32) & ~np.uint32(1) | (keys & np.uint64(1)).astype(np.uint32)
            yield by_bucket(keys, bits, {"keys": short, "n": (ends - at).astype(np.uint32)})

    def choose(table: pa.Table) -> pa.Table:
        keys, n = from_planes(table["keys"], np.uint32), from_planes(table["n"], np.uint32)
        order = np.argsort(keys)
        keys = keys[order]
        at = firsts(keys >> np.uint32(1))
        ends = np.append(at[1:], len(keys))
        passed = (np.add.reduceat(n[order].astype(np.int64), at) >= least) & (keys[ends - 1] & np.uint32(1) > 0)
        part = np.zeros(1 << (FILTER_BITS - bits), bool)
        part[keys[at[passed]] >> np.uint32(32 - FILTER_BITS + bits)] = True
        return pa.table({"bucket": table["bucket"][:1], "part": pa.array([np.packbits(part, bitorder="little").tobytes()], pa.binary())})

    counted = texts.mapInArrow(count, "bucket long, keys binary, n binary")
    found = np.zeros((1 << bits, 1 << (FILTER_BITS - bits - 3)), np.uint8)
    for row in counted.groupBy("bucket").applyInArrow(choose, "bucket long, part binary").collect():
        found[row["bucket"]] = np.frombuffer(row["part"], np.uint8)
    return found.ravel()


def passes(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the hashes the filter lets pass."""
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (found[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
