"""Mixing sources to target weights, by blocks of a fixed number of words.

Each source's documents are packed, end to end, into blocks. The mix is a row
of slots, dealt over output shards: every shard draws how many of its slots
each source gets, and a source's n-th slot holds the block that a pseudorandom
permutation of its blocks names n-th. A source whose target is larger than
itself starts over with another permutation, so its blocks repeat evenly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.llm.texts import WORD_PATTERN, bound_batches, mix, released, text_blocks
from stoplens.session import checkpoint_root

BLOCK_WORDS = 128
SHARD_BLOCKS = 65_536
MOST_REPEATS = 3
MAX_SOURCES = 10_000
BUCKET_DOCS = 5_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: shares of the sum of all sizes by weight.

    No target exceeds ``most`` times its source's size; what is above goes to
    the others by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free = most * sizes, np.ones(len(sizes), bool)
    while free.any():
        left = sizes.sum() - targets[~free].sum()
        shares = left * weights / weights[free].sum()
        above = free & (shares > most * sizes)
        if not above.any():
            targets[free] = shares[free]
            break
        free &= ~above
    return targets.tolist()


def permuted(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The images of ``places`` under a pseudorandom permutation of 0 to n - 1.

    A four-round Feistel network permutes the next power of four; images
    beyond n are sent through again until they fall below it.
    """
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)

    def rounds(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + k + 1) * 0x9E3779B1)) & low)
        return left << half | right

    out = rounds(places.astype(np.uint64))
    while (beyond := out >= n).any():
        out[beyond] = rounds(out[beyond])
    return out.astype(np.int64)


@dataclass(frozen=True)
class Mix:
    """A mix of documents.

    ``documents`` has a row for each document (doc_id, text_hash, source, size,
    copies, source_size, target, row), ``pieces`` one for each part of a document that
    fills a slot (shard, slot, row, from_word, words).
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = BLOCK_WORDS,
             shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> Mix:
    """Choose what a mix of ``docs`` (doc_id, source, text) takes from each document.

    Sources, by code point and null last, weigh ``weights``, repeating. Their
    words add up to those of all documents; each source's come within about a
    block of its target. Equal input gives an equal mix. Texts that are null or
    have no word are never taken. Each row is a document of its own, also where
    others repeat its id or all of it. Other columns are ignored. More than ``MAX_SOURCES`` sources
    are refused, as the table of sources travels to every task.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"),
                    docs["source"].cast("string").alias("source"),
                    F.coalesce(F.regexp_count(docs["text"], F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "text_hash", "source", "size").agg(F.count("*").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    found = (sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
             .limit(MAX_SOURCES + 1).collect())
    if len(found) > MAX_SOURCES:
        raise ValueError(f"the documents name more than {MAX_SOURCES} sources")
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r.size for r in found], [weights[k % len(weights)] for k in range(len(found))])
    sources = F.broadcast(spark.createDataFrame(
        [(k, r.source, r.size, t, -(-r.n // BUCKET_DOCS)) for k, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source_no int, name string, source_size long, target double, buckets int"))
    known = sized.join(sources, sized["source"].eqNullSafe(sources["name"])).drop("name")

    # Pack: a source's documents lie end to end in buckets of bounded length.
    order = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "text_hash", "copy")
    packed = (known.where("size > 0").withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash", "copy"), F.col("buckets")))
              .withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    buckets = packed.groupBy("source_no", "bucket").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    start = F.col("end") - F.col("size")
    begin = F.greatest(start, F.col("block") * block_words)
    stored = (
        packed.join(buckets, ["source_no", "bucket"])
        .withColumn("block", F.explode(F.sequence(F.floor(start / block_words), F.floor((F.col("end") - 1) / block_words))))
        .select("source_no", (F.col("first_block") + F.col("block")).alias("block"), "row",
                (begin - start).alias("from_word"),
                (F.least("end", (F.col("block") + 1) * block_words) - begin).alias("words"))
    )

    # Draw: the slots of each shard go to the sources at random, in all as many as their targets need.
    blocks = {r.source_no: r.blocks for r in buckets.groupBy("source_no").agg(F.sum("blocks").alias("blocks")).collect()}
    slots = np.array([round(t * blocks.get(k, 0) / max(1, r.size)) for k, (r, t) in enumerate(zip(found, targets, strict=True))])
    shards = int(-(-slots.sum() // shard_blocks))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                size = min(shard_blocks, int(slots.sum()) - shard * shard_blocks)
                drawn = np.random.default_rng([seed, shard]).multinomial(size, slots / slots.sum())
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(slots)), "drawn": drawn})

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                n = blocks[r.source_no]
                for at in range(r.first, r.first + r.taken, shard_blocks):
                    nth = np.arange(at, min(at + shard_blocks, r.first + r.taken))
                    block = np.empty(len(nth), np.int64)
                    for again in np.unique(nth // n):
                        here = nth // n == again
                        block[here] = permuted(nth[here] % n, n, seed + 1000 * r.source_no + int(again))
                    yield pd.DataFrame({"shard": r.shard, "source_no": r.source_no, "slot": nth, "block": block})

    draws = spark.range(shards).mapInPandas(draw, "shard long, source_no int, drawn long")
    # What chance leaves over or short is settled at the end: the last draws of a source are cut at its
    # number of slots, and slots still missing form one more shard.
    missing = spark.createDataFrame([(shards, k, int(n)) for k, n in enumerate(slots)] or [(0, 0, 0)],
                                    "shard long, source_no int, drawn long")
    wanted = F.element_at(F.array(*map(F.lit, map(int, slots))), F.col("source_no") + 1) if len(slots) else F.lit(0)
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (draws.union(missing).withColumn("first", F.coalesce(F.sum("drawn").over(earlier), F.lit(0)))
             .withColumn("taken", F.least("drawn", wanted - F.col("first"))).where("taken > 0"))
    filled = dealt.select("shard", "source_no", "first", "taken").mapInPandas(
        fill, "shard long, source_no int, slot long, block long")
    # Spark takes the slots for as few as the draws they come from, so it has to be told not to broadcast them.
    pieces = filled.hint("merge").join(stored, ["source_no", "block"]).select("shard", "slot", "row", "from_word", "words")
    return Mix(known.select("doc_id", "text_hash", "source", "copies", "size", "source_size", "target", "row"), pieces)


def words_taken(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), **options: int) -> DataFrame:
    """How many words the mix takes from each document, repeats counted, beside its source's target."""
    plan = plan_mix(docs, weights, **options)
    taken = plan.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return plan.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), **options: int) -> DataFrame:
    """The documents as the mix takes them, with all their columns.

    A document comes out once for each time that its most repeated block is
    taken. Each copy holds the blocks taken at least that often, so all copies
    together have exactly the words of the mix. Where blocks between them are
    missing, each passage is a row of its own, so that no text joins what was
    apart. Documents of which no block is taken are gone. ``n_chars``, where
    there is such a column, is counted anew. Rows alike in id, source and text
    are taken one by one, but all come out with the other columns of one of them.
    """
    bound_batches(docs.sparkSession)
    plan = plan_mix(docs, weights, **options)
    times = plan.pieces.groupBy("row", "from_word", "words").agg(F.count("*").alias("times"))
    parts = (times.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("from_word", "words", "times"))).alias("_parts"))
             .join(plan.documents, "row").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source"), "_parts"))
    schema, names = docs.schema, docs.columns
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    if plan.documents.where("copies > 1 and size > 0").limit(1).count():
        hashed = hashed.dropDuplicates(["doc_id", "_text_hash", "source"])
    joined = hashed.join(parts, hashed["doc_id"].eqNullSafe(parts["_id"]) & (hashed["_text_hash"] == parts["_hash"])
                         & hashed["source"].eqNullSafe(parts["_source"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at, to, block in text_blocks(batch, "text"):
                rows, texts = [], []
                for k, parts in enumerate(batch.column("_parts")[at:to].to_pylist()):
                    first = block.first[k]
                    for copy in range(1, max(p["times"] for p in parts) + 1):
                        spans: list[list[int]] = []
                        for p in parts:
                            if p["times"] < copy:
                                continue
                            if spans and spans[-1][1] == p["from_word"]:
                                spans[-1][1] += p["words"]
                            else:
                                spans.append([p["from_word"], p["from_word"] + p["words"]])
                        rows += [k] * len(spans)
                        texts += [block.data[block.starts[first + a] : block.ends[first + b - 1]].tobytes().decode() for a, b in spans]
                out = batch.slice(at, to - at).take(pa.array(rows, pa.int64()))
                columns = {name: out.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array(map(len, texts), pa.int64()).cast(out.column("n_chars").type)
                yield pa.RecordBatch.from_pydict(columns)

    return joined.select(*(hashed[c] for c in names), "_parts").mapInArrow(cut, schema)
