"""Repeated passages: remove what an earlier document already says, word for word.

A passage counts from ``size`` words on. Any run of that many words holds one of
the blocks that a document is cut into from its start, each half as long. So

1. all blocks are indexed, and every run of words as long as a block probes the
   index, wherever it starts. What blocks meet elsewhere goes to a filter of a
   fixed size;
2. around these anchors, whole runs of ``size`` words are compared: those that a
   document with a smaller id has too are extended to the longest repeats;
3. every document is written again without them.

A passage that a third of all documents share costs each task one entry for each
of its words: within a batch the smallest id speaks for all, and the others are
repeats of it already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.gram_filter import bucket_bits, by_bucket, common_grams, firsts, from_planes, passes
from stoplens.llm.texts import TextBlock, bound_batches, mix, text_blocks, windows
from stoplens.session import checkpoint_root, release_shuffles

WORDS = 50
BROADCAST_ROWS = 1_000_000
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_SPOTS = {"docs": np.int64, "tags": np.uint32, "places": np.uint32}


def _runs(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words, the place of its first word in its text, and whether it ends in that text."""
    words, owners = block.word_hashes(), block.owners()
    hashes = windows(words, length)
    places = np.arange(len(words)) - block.first[owners]
    return hashes, places[: len(hashes)], owners[: len(hashes)] == owners[len(owners) - len(hashes) :]


def _once(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch without rows that repeat another one's id and text."""
    ids = np.stack([batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy()], axis=1)
    return batch.take(pa.array(np.sort(np.unique(ids, axis=0, return_index=True)[1])))


def _repeated_runs(texts: DataFrame, anchors: np.ndarray, size: int, bits: int) -> DataFrame:
    """Where runs of ``size`` words start that a smaller id has too: packed documents, tags and places."""
    shared = texts.sparkSession.sparkContext.broadcast(anchors)
    half = (size + 1) // 2

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, found = _once(batch), []
            ids, tags = batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy().astype(np.uint32)
            for at, to, block in text_blocks(batch, "text"):
                hashes, places, _ = _runs(block, half)
                hits = np.append(0, np.cumsum(passes(shared.value, hashes)))
                n = len(block.starts) - size + 1
                if n <= 0:
                    continue
                owners = block.owners()
                reach = size - half + 1
                start = np.flatnonzero((hits[reach : reach + n] > hits[:n]) & (owners[size - 1 :] == owners[:n]))
                # The first and the last half of a run tell all its words.
                found.append((mix(hashes[start] * _FACTOR + hashes[start + size - half]), ids[at:to][owners[start]],
                              tags[at:to][owners[start]], places[start].astype(np.uint32)))
            if not found:
                continue
            keys, *spots = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((spots[0], keys))
            keys, spots = keys[order], [x[order] for x in spots]
            at = firsts(keys)
            later = spots[0] != np.repeat(spots[0][at], np.diff(np.append(at, len(keys))))
            yield by_bucket(keys[~later], bits, {"keys": keys[~later], **dict(zip(_SPOTS, (x[~later] for x in spots), strict=True))})
            # Repeats of another document of this batch are known as such: they go on without keys.
            for part in np.array_split(np.flatnonzero(later), 1 + later.sum() // 100_000):
                if len(part):
                    packed = by_bucket(np.zeros(len(part), np.uint64), bits, {"keys": keys[:0], **dict(zip(_SPOTS, (x[part] for x in spots), strict=True))})
                    yield packed.set_column(0, "bucket", pa.array([-1 - int(keys[part[0]] >> np.uint64(64 - bits))]))

    def compare(table: pa.Table) -> pa.Table:
        spots = [from_planes(table[name], kind) for name, kind in _SPOTS.items()]
        if table["bucket"][0].as_py() >= 0:
            keys = from_planes(table["keys"], np.uint64)
            order = np.lexsort((spots[0], keys))
            keys, spots = keys[order], [x[order] for x in spots]
            at = firsts(keys)
            later = spots[0] != np.repeat(spots[0][at], np.diff(np.append(at, len(keys))))
            spots = [x[later] for x in spots]
        # From here on, all of a document goes to one bucket.
        keys = mix(spots[0].view(np.uint64) * _FACTOR + spots[1])
        order = np.argsort(keys)
        return pa.Table.from_batches([by_bucket(keys[order], bits, dict(zip(_SPOTS, (x[order] for x in spots), strict=True)))])

    kinds = "docs binary, tags binary, places binary"
    return texts.mapInArrow(around, f"bucket long, keys binary, {kinds}").groupBy("bucket").applyInArrow(compare, f"bucket long, {kinds}")


def repeated_passages(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """The longest passages of ``docs`` (doc_id, tag, text) that a document with a smaller id has too.

    Returns doc_id, tag, begins and ends: word numbers, from 0, ends exclusive.
    """
    bits, half = bucket_bits(docs), (size + 1) // 2

    def probes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, blocks = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for _, _, block in text_blocks(_once(batch), "text"):
            hashes, places, whole = _runs(block, half)
            keys.append(hashes[whole])
            blocks.append(places[whole] % half == 0)
        return np.concatenate(keys), np.concatenate(blocks)

    anchors = common_grams(docs, probes, 2, bits)
    release_shuffles(docs.sparkSession)

    def extend(table: pa.Table) -> pa.Table:
        ids, tags, places = (from_planes(table[name], kind) for name, kind in _SPOTS.items())
        order = np.lexsort((places, tags, ids))
        ids, tags, places = ids[order], tags[order], places[order].astype(np.int64)
        new = np.append(True, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1]))
        begin = np.flatnonzero(new | np.append(True, places[1:] > places[:-1] + size))
        end = np.append(begin[1:], len(ids)) - 1
        text = np.flatnonzero(new[begin])
        offsets = pa.array(np.append(text, len(begin)).astype(np.int32))
        spans = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (places[begin], places[end] + size)]
        return pa.table([pa.array(ids[begin[text]]), pa.array(tags[begin[text]].astype(np.int64)), *spans], ["doc_id", "tag", "begins", "ends"])

    return _repeated_runs(docs, anchors, size, bits).groupBy("bucket").applyInArrow(
        extend, "doc_id long, tag long, begins array<long>, ends array<long>")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = WORDS) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too.

    Passages are runs of ``size`` words or more, compared as they are written and
    in the texts as given, not in what is left of them. Returns doc_id, n_words,
    n_removed and kept: the words left, with one space between them.

    A null text has no words. Rows that share an id don't count as repeats of one
    another, and a row without an id stays whole and takes nothing from others.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    release_shuffles(spark)
    tag = F.xxhash64(docs[text_column]).bitwiseAND(F.lit(2**32 - 1))
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), tag.alias("tag"), docs[text_column].alias("text"))
    repeats = repeated_passages(texts.where("doc_id is not null"), size).checkpoint()
    release_shuffles(spark)
    few = repeats.count() <= BROADCAST_ROWS
    marked = texts.join(F.broadcast(repeats) if few else repeats, ["doc_id", "tag"], "left").select("doc_id", "text", "begins", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begins", "ends")), strict=True):
                words = (text.as_py() or "").encode().split()
                kept = words
                if begins.is_valid:
                    edges = [0, *(x for pair in zip(begins.as_py(), ends.as_py(), strict=True) for x in pair), len(words)]
                    kept = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
