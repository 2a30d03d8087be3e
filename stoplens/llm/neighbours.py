"""Approximate nearest neighbours by a pruned graph in each shard.

Vectors are dealt into shards of bounded size. In a shard every vector gets
edges to near ones: a greedy search proposes them, and a relaxed distance rule
drops those that an edge already kept leads to anyway, so that the few edges
left point in different directions. A query walks each shard's graph with a
beam of the best vectors seen, and the shards' results are merged.

Equal vectors are one vertex, so a vector that occurs a million times costs no
more than any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 5_000
QUERY_ROWS = 2_000
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 96
RELAX = 1.2


def beam_search(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for all queries at once: the best vertices seen, nearest first, and their squared distances.

    ``edges`` has a row for each vertex, filled up with -1. Where fewer than
    ``beam`` vertices are reached, the rest is -1.
    """
    rows = np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", vectors, vectors)
    best = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    best[:, 0], done[:, 0] = start, False
    far[:, 0] = ((queries - vectors[start]) ** 2).sum(1)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, start] = seen[:, -1] = True
    live = np.arange(len(queries))
    while len(live):
        at = np.argmin(done[live], 1)  # the nearest one not yet followed
        done[live, at] = True
        near = edges[best[live, at]]
        fresh = ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        found = norms[near] - 2 * np.einsum("ij,ikj->ik", queries[live], vectors[near]) + np.einsum(
            "ij,ij->i", queries[live], queries[live])[:, None]
        found = np.where(fresh, found, np.inf)
        all_far = np.concatenate([far[live], found], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :beam]
        pick = rows[: len(live)], order
        far[live] = all_far[pick]
        best[live] = np.concatenate([best[live], np.where(fresh, near, -1)], 1)[pick]
        done[live] = np.concatenate([done[live], ~fresh], 1)[pick]
        live = live[~done[live].all(1)]
    return best, far


def _prune(point: int, near: np.ndarray, vectors: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Keep the nearest, drop what is nearer to it (relaxed) than to the point, and so on."""
    near = np.unique(near[(near >= 0) & (near != point)])
    far = ((vectors[near] - vectors[point]) ** 2).sum(1)
    order = np.argsort(far, kind="stable")
    near, far = near[order], far[order]
    own = vectors[near]
    norms = np.einsum("ij,ij->i", own, own)
    between = norms[:, None] + norms - 2 * own @ own.T
    left, kept = np.ones(len(near), bool), []
    while left.any() and len(kept) < degree:
        k = int(np.argmax(left))
        kept.append(k)
        left[k] = False
        left &= relax**2 * between[k] > far
    return near[kept]


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """Edges of each vector (filled up with -1) and the vertex to start from."""
    n = len(vectors)
    random = np.random.default_rng(1)
    start = int(np.argmin(((vectors - vectors.mean(0)) ** 2).sum(1)))
    edges = np.full((n, degree), -1)
    order = random.permutation(n)
    # The first few are joined at random; then ever larger batches search the graph so far.
    begin = order[: min(n, degree + 1)]
    if start not in begin:
        begin = np.append(begin, start)
    for p in begin:
        near = _prune(p, begin, vectors, degree, relax)
        edges[p, : len(near)] = near
    for turn in range(2):
        at = 0
        while at < n:
            batch = order[at : at + max(16, min(500, at // 2))]
            at += len(batch)
            found, _ = beam_search(vectors[batch], vectors, edges, start, beam)
            back: dict[int, list[int]] = {}
            for p, seen in zip(batch.tolist(), found, strict=True):
                near = _prune(p, np.concatenate([seen, edges[p]]), vectors, degree, relax if turn else 1.0)
                edges[p] = -1
                edges[p, : len(near)] = near
                for q in near.tolist():
                    back.setdefault(q, []).append(p)
            for q, more in back.items():
                own = edges[q][edges[q] >= 0]
                more = np.setdiff1d(more, own)
                if len(own) + len(more) > degree:
                    own = _prune(q, np.concatenate([own, more]), vectors, degree, relax)
                else:
                    own = np.concatenate([own, more])
                edges[q] = -1
                edges[q, : len(own)] = own
    return edges, start


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and all its numbers finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision; equal distances go to the smaller id. Vectors that are
    null, zero or not finite take no part, and only vectors of the same length
    are compared. Candidates are all other rows; some of the nearest may be
    missed, as the search is approximate. Repeated rows count once; of several
    vectors with one id, the least is searched for. An empty table gives no rows,
    and other columns are ignored.
    """
    rows = vectors.select(vectors[id_column].cast("long").alias("vec_id"), queries.alias("asks"),
                          vectors[vector_column].cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    rows = rows.withColumn("dim", F.size("vector"))
    # Only the first ids of equal vectors can be among the nearest; one more, as a query skips itself.
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (rows.withColumn("nth", F.dense_rank().over(first)).where(F.col("nth") <= k + 1)
                .groupBy("dim", "vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    asked = rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("dim", "vector")).alias("of")).select("query_id", "of.*")
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.reset_index(drop=True)
        edges, start = build_graph(np.stack(frame["vector"]).astype(np.float32))
        return frame.assign(place=np.arange(len(frame)), edges=list(edges.astype(np.int32)), start=start)

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        graph = graph.sort_values("place", ignore_index=True)
        exact = np.stack(graph["vector"])
        small, edges = exact.astype(np.float32), np.stack(graph["edges"]).astype(np.int64)
        wanted, ids, out = np.stack(asked["vector"]), graph["ids"].tolist(), []
        for at in range(0, len(asked), 256):
            part = wanted[at : at + 256]
            found, _ = beam_search(part.astype(np.float32), small, edges, int(graph["start"][0]), SEARCH_BEAM)
            for query, vector, near in zip(asked["query_id"][at : at + 256], part, found, strict=True):
                near = near[near >= 0]
                far = np.sqrt(((exact[near] - vector) ** 2).sum(1))
                # All vectors as near as the last one count, as their ids decide between them.
                best = np.flatnonzero(far <= np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)])
                hits = sorted((far[b], i) for b in best for i in ids[near[b]] if i != query)[:k]
                out += [(query, i, d) for d, i in hits]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    graphs = dealt.groupBy("dim", "shard").applyInPandas(
        build, "dim int, vector array<double>, ids array<long>, shard long, place int, edges array<int>, start int")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    keys = "dim", "shard", "block"
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
