"""Near-duplicate documents: all pairs whose sets of word n-grams overlap enough.

Two documents link when their n-gram sets have a Jaccard similarity of at least
0.8. The join is exact up to collisions of 64-bit hashes and never compares all
pairs:

1. Each set is ordered by hash. Linked sets share several of their first
   n-grams, as many as their sizes tell, so a document that shares fewer with
   the whole corpus is out. Most are, whatever passages they have in common.
2. The sets left are dealt into blocks, alike ones together. In each block the
   product of the document by n-gram matrix with itself counts the overlaps;
   pairs below the bound that their sizes give are dropped, and what is left
   joins documents to components. This is repeated once with other blocks for
   the documents that still share enough with other components.
3. Documents that could still link to another component are compared with
   all its members, again in blocks.

So a group of thousands of copies costs in proportion to its size, and none of
its links between different texts is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.llm.components import connected_components
from stoplens.llm.texts import bound_batches, mix, released, text_blocks, windows
from stoplens.session import checkpoint_root, release_shuffles

WORDS, PERCENT = 5, 80
BLOCK_DOCS = 400
# Small blocks of text keep Python workers small, which stay beside the executor for a while.
READ_BYTES = 500_000
ROUNDS = 2
BROADCAST_ROWS = 1_000_000
DENSE_DEGREE = 12
# How much of a set two linked ones surely share in its beginning, at first and among those left.
SHARED, SHARED_LATER = 5, 30


def _required(n: Column, percent: int) -> Column:
    """The least overlap of a set of n with any set that it links to."""
    return F.ceil(n * percent / 100)


def _sure(n: Column, percent: int, shared: int) -> Column:
    """How many n-grams a set of n has in common, in their beginnings, with any set that it links to."""
    return F.greatest(F.lit(1), F.floor(_required(n, percent) * shared / 100)).cast("int")


def _beginning(n: Column, percent: int, shared: int) -> Column:
    """How much of a set of n has to be looked at for that."""
    return (n - _required(n, percent) + F.greatest(F.lit(1), F.floor(n * shared / 100))).cast("int")


def gram_sets(docs: DataFrame, percent: int, words: int = WORDS, whole: bool = False) -> DataFrame:
    """The n-gram set of each text: node (hash of the set), n (its size), grams (hashes, in order).

    ``docs`` has a column ``text``; its other columns stay. Without ``whole``
    only the set's beginning is returned: what step 1 compares.
    """
    kept = [c for c in docs.columns if c != "text"]
    fields = "".join(f"`{name}` {kind}, " for name, kind in docs.dtypes if name != "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at, to, block in text_blocks(batch, "text", lower=True, size=READ_BYTES):
                hashed = block.word_hashes()
                grams = windows(hashed, words)
                nodes, sizes, sets = [], [], []
                for first, end in zip(block.first[:-1], block.first[1:], strict=True):
                    if end - first >= words:
                        found = np.unique(grams[first : end - words + 1])
                    else:
                        found = mix(windows(hashed[first:end], end - first) + np.uint64(end - first)) if end > first else grams[:0]
                    n = len(found)
                    sizes.append(n)
                    nodes.append(int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None)
                    sets.append(found if whole else found[: n + (-n * percent) // 100 + max(1, n * SHARED // 100)])
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[at:to] for c in kept), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))], [*kept, "node", "n", "grams"])

    return docs.select(*kept, "text").mapInArrow(run, f"{fields}node long, n int, grams array<long>")


def overlap_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets link, as a square of booleans: the product of the incidence matrix with itself.

    N-grams of few sets add to single cells, those of many are multiplied as
    dense columns, a bounded number at a time.
    """
    size = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), size)
    _, columns, degree = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A set too few of whose n-grams any other has can't link.
    shared = degree[columns] > 1
    able = 100 * np.bincount(rows[shared], minlength=len(sets)) >= percent * size
    use = shared & able[rows]
    rows, columns = rows[use], columns[use]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    thin = degree[columns] <= DENSE_DEGREE
    order = np.argsort(columns[thin], kind="stable")
    r, c = rows[thin][order], columns[thin][order]
    for k in range(1, DENSE_DEGREE):
        same = np.flatnonzero(c[k:] == c[:-k])
        if not len(same):
            break
        cells = np.bincount(r[same] * len(sets) + r[same + k], minlength=overlap.size)
        overlap += cells.reshape(overlap.shape)
    overlap += overlap.T
    if not thin.all():
        names, dense = np.unique(columns[~thin], return_inverse=True)
        r = rows[~thin]
        order = np.argsort(dense, kind="stable")
        r, dense = r[order], dense[order]
        for at in range(0, len(names), 4096):
            lo, hi = np.searchsorted(dense, [at, at + 4096])
            part = np.zeros((len(sets), min(4096, len(names) - at)), np.float32)
            part[r[lo:hi], dense[lo:hi] - at] = 1
            overlap += part @ part.T
    links = 100 * overlap.astype(np.int64) >= percent * (size[:, None] + size - overlap.astype(np.int64))
    np.fill_diagonal(links, False)
    return links


def _block_edges(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """An edge from each document of a block to the least of those it is joined to."""
    frame = frame.drop_duplicates("node").sort_values("node", ignore_index=True)
    links = overlap_links([np.asarray(g) for g in frame["grams"]], percent)
    head = np.arange(len(frame))
    for start in np.flatnonzero(links.any(1)):
        if head[start] == start:
            seen = front = np.arange(len(frame)) == start
            while front.any():
                front = links[front].any(0) & ~seen
                seen = seen | front
            head[seen] = start
    at = np.flatnonzero(head != np.arange(len(frame)))
    nodes = frame["node"].to_numpy()
    return pd.DataFrame({"a": nodes[at], "b": nodes[head[at]]})


def _blocks(sets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Edges found in blocks of documents with the same least n-gram, under another order in each turn."""
    key = F.array_min(F.transform("grams", lambda g: F.xxhash64(g, F.lit(turn))))
    keyed = sets.select("node", "grams", key.alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("head"))
    bins = max(1, sets.count() // BLOCK_DOCS)
    parts = F.ceil(F.col("size") / BLOCK_DOCS).cast("int")
    # A large group fills several blocks, all of which have its first document.
    own = F.when(F.col("node") == F.col("head"), F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node", F.lit(turn)), parts).cast("int")))
    dealt = keyed.join(sizes, "key").withColumn("part", F.explode(own)).select(
        "node", "grams", F.when(parts == 1, F.pmod("key", F.lit(bins))).otherwise(F.col("key")).alias("block"),
        F.when(parts == 1, -1).otherwise(F.col("part")).alias("part"))
    return dealt.groupBy("block", "part").applyInPandas(lambda frame: _block_edges(frame, percent), "a long, b long")


def _sharing(sets: DataFrame, sizes: DataFrame, least: Column, components: DataFrame | None = None) -> DataFrame:
    """Documents with at least ``least`` n-grams that other components have too: (node, component, n, grams).

    ``sizes`` has the size n of each whole set. Without ``components`` each document is one of its own.
    """
    rows, own = sets.select("node", "grams"), "node"
    if components is not None:
        rows, own = rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "component"
    each = rows.withColumn("gram", F.explode("grams")).drop("grams")
    across = each.groupBy("gram").agg(F.min(own).alias("lo"), F.max(own).alias("hi")).where("lo <> hi")
    found = each.join(across.select("gram"), "gram", "left_semi").groupBy(*rows.drop("grams").columns).agg(F.collect_set("gram").alias("grams"))
    return (found.join(sizes.select("node", "n").distinct(), "node").where(F.size("grams") >= least)
            .select("node", F.col(own).alias("component"), "n", "grams").checkpoint())


def _joined(components: DataFrame | None, edges: DataFrame) -> DataFrame:
    """The components after adding edges."""
    if components is not None:
        edges = edges.union(components.select("node", "component"))
    return connected_components(edges)


def _compared(active: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges between different components, from comparing all documents that could have one.

    ``active`` has the n-grams of their whole sets that other components have too.
    Every document lives in one block: with its component if that fills one, else
    with documents that have the same most common n-gram. It also visits each later
    block, other than its component's, that has one of its rarest shared n-grams.
    Visitors are dealt into columns, each of which meets all that live in the block.
    """
    bins = max(1, active.count() // BLOCK_DOCS)
    each = active.select("node", "n", "component", F.size("grams").alias("shared"), F.explode("grams").alias("gram"))
    seen = each.groupBy("gram").agg(F.count("*").alias("seen"))
    # Of the n-grams shared, two linked documents have one of the rarest in common.
    most = (F.first("shared") - _required(F.first("n"), percent) + 1).cast("int")
    ranked = each.join(seen, "gram").groupBy("node", "component").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("seen", "gram"))), F.lit(1), most).alias("rare"),
        F.max(F.struct("seen", "gram"))["gram"].alias("common"))
    sizes = active.groupBy("component").agg(F.count("*").alias("size"))
    full = F.col("size") >= BLOCK_DOCS
    placed = ranked.join(sizes, "component").select(
        "node", "rare", F.when(full, F.col("size")).otherwise(0).alias("size"), F.when(full, F.col("component")).otherwise(F.col("common")).alias("key"))
    crowds = placed.groupBy("size", "key").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("parts"))
    lives = F.struct("size", F.when((F.col("size") == 0) & (F.col("parts") == 1), F.pmod("key", F.lit(bins))).otherwise(F.col("key")).alias("key"),
                     F.when(F.col("parts") == 1, -1).otherwise(F.pmod(F.xxhash64("node"), "parts")).alias("part"))
    homes = placed.join(crowds, ["size", "key"]).select("node", "rare", lives.alias("home")).checkpoint()

    kept = homes.select("node", "home", F.explode("rare.gram").alias("gram"))
    there = kept.select("gram", F.col("home").alias("to")).distinct()
    same = (F.col("to.size") > 0) & (F.col("to.size") == F.col("home.size")) & (F.col("to.key") == F.col("home.key"))
    visits = kept.join(there, "gram").where((F.col("to") > F.col("home")) & ~same).select("node", F.col("to").alias("home")).distinct()
    guests = visits.groupBy("home").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("columns"))
    residents = homes.join(guests, "home", "left").where("home.size = 0 or columns is not null").select(
        "node", "home", F.explode(F.sequence(F.lit(1), F.coalesce("columns", F.lit(1)))).alias("column"))
    visitors = visits.join(guests, "home").select(
        "node", "home", (F.pmod(F.xxhash64("node", F.lit(1)), "columns") + 1).alias("column"))
    blocks = residents.union(visitors).select("node", "home.*", "column").join(sets.select("node", "grams"), "node")
    return blocks.groupBy("size", "key", "part", "column").applyInPandas(lambda frame: _block_edges(frame, percent), "a long, b long")


def _grouped(docs: DataFrame, id_column: str, text_column: str, words: int, percent: int) -> DataFrame:
    """Each row's doc_id and text_hash, the size n of its n-gram set and its component (null without words)."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    release_shuffles(spark)
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    # The sets' beginnings are made again where they are needed, which costs less than to store them.
    beginnings = gram_sets(texts, percent, words)
    begun = beginnings.drop("grams").checkpoint()

    # 1. Documents whose beginning shares enough with any others.
    near = _sharing(beginnings, begun, _sure(F.col("n"), percent, SHARED))
    release_shuffles(spark)

    # 2. Their whole sets, from one text for each set; most of each has to be shared.
    one = (begun.select("node", "doc_id", "text_hash").join(near.select("node"), "node", "left_semi")
           .groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("of")).select("of.*"))
    few = near.count() <= BROADCAST_ROWS
    chosen = texts.join(F.broadcast(one) if few else one, texts["doc_id"].eqNullSafe(one["doc_id"])
                        & (texts["text_hash"] == one["text_hash"]), "left_semi")
    sets = gram_sets(chosen.select("text"), percent, words, whole=True).dropDuplicates(["node"]).checkpoint()
    release_shuffles(spark)
    least = _sure(F.col("n"), percent, SHARED_LATER)
    first = F.slice("grams", F.lit(1), _beginning(F.col("n"), percent, SHARED_LATER))
    active, components = _sharing(sets.withColumn("grams", first), sets, least), None
    release_shuffles(spark)
    for turn in range(ROUNDS):
        components = _joined(components, _blocks(sets.join(active.select("node"), "node", "left_semi"), turn, percent))
        active = _sharing(active, active, least, components)
        release_shuffles(spark)

    # 3. What is left between different components, now by whole sets: documents
    # that only have a long passage in common are out.
    whole = sets.join(active.select("node"), "node", "left_semi")
    active = _sharing(whole, active, _required(F.col("n"), percent), components)
    components = _joined(components, _compared(active, sets, percent))

    return begun.select("doc_id", "text_hash", "n", "node").join(components, "node", "left").select(
        "doc_id", "text_hash", "n", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document with the size of its n-gram set and the least id it is linked to, directly or not.

    Texts are compared by their sets of ``words`` words in a row, A to Z in
    lower case; a shorter text counts as one n-gram. Documents link when
    100 * common n-grams >= ``percent`` * all n-grams of both. A text without
    words, or null, has size 0 and is linked with nothing. Repeated rows stay
    and are linked to each other; other columns are ignored.
    """
    placed = _grouped(docs, id_column, text_column, words, percent)
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, less all but one of each group of linked ones.

    The one with the smallest id stays, or with the smallest text hash of equal
    ids; a null id comes first. Rows that share an id count one by one: a unique
    text stays whatever its id. Texts without words all stay.
    """
    placed = _grouped(docs, "doc_id", "text", WORDS, percent).where("component is not null").checkpoint()
    row = F.struct("doc_id", "text_hash")
    kept = placed.groupBy("component").agg(F.min(row).alias("kept"), F.count("*").alias("rows")).where("rows > 1")
    others = placed.join(kept, "component").where(~row.eqNullSafe(F.col("kept"))).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct().checkpoint()
    again = placed.groupBy(row.alias("row")).agg(F.count("*").alias("rows")).where("rows > 1").select(
        F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")).checkpoint()

    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))

    def matched(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        same = rows["doc_id"].cast("long").eqNullSafe(listed["_id"]) & (rows["_text_hash"] == listed["_hash"])
        return rows.join(F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed, same, how)

    left = matched(hashed, others, "left_anti")
    if again.limit(1).count():
        left = matched(left, again, "left_anti").union(matched(left, again, "left_semi").dropDuplicates(["doc_id", "_text_hash"]))
    return left.select(*docs.columns)
