"""Exact search for the vectors with the greatest inner products: MaxScore.

The vectors are dealt to shards. In a shard each dimension is a term, and the
components of all vectors there are its postings. A query weighs the terms, and
the range of a term's postings bounds what it can add to a score. Terms that
together cannot lift a vector to the scores found so far are non-essential: the
postings of the other terms are read in full, those of the non-essential ones only
for vectors that can still compete. The shards' best rows are merged at the end."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, queries that are compared with it in one task, and
#: vectors that are scored before the bar for the next ones rises.
SHARD, BLOCK, STEP = 8192, 8192, 2048


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is
    null or holds a component that is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column for each vector; missing components are zero."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((width, len(vectors)), dtype=np.int64)
    column = np.repeat(np.arange(len(vectors)), sizes)
    out[np.arange(len(column)) - np.repeat(np.cumsum(sizes) - sizes, sizes), column] = vectors.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def best_of_shard(weights: np.ndarray, own: int, postings: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest scores of a query in a shard and their ids, ties to the
    smaller id; ``own`` is the query's id, which takes no part."""
    used = np.flatnonzero(weights)
    weights, postings = weights[used], postings[used]
    ends = np.stack([postings.min(axis=1), postings.max(axis=1)]) * weights
    order = np.argsort(ends.min(axis=0) - ends.max(axis=0), kind="stable")  # widest range first
    # What the terms from each one on can add at most.
    left = np.append(np.cumsum(ends.max(axis=0)[order][::-1])[::-1], 0)
    least = np.append(np.cumsum(ends.min(axis=0)[order][::-1])[::-1], 0)
    best, names = np.zeros(0, dtype=postings.dtype), ids[:0]
    for start in range(0, len(ids), STEP):
        part = slice(start, min(start + STEP, len(ids)))
        bar = best[-1] if len(best) == k else -np.inf
        # A vector with the least of all essential terms is out if the rest cannot make up for it.
        essential = min(int(np.searchsorted(-(left - least + least[0]), -bar, side="right")), len(order))
        scores = np.zeros(part.stop - part.start, dtype=postings.dtype)
        for term in order[:essential]:
            scores += weights[term] * postings[term, part]
        alive = np.flatnonzero((scores + left[essential] >= bar) & (ids[part] != own))
        scores = scores[alive]
        for at in range(essential, len(order)):
            scores += weights[order[at]] * postings[order[at], part][alive]
            competes = scores + left[at + 1] >= bar
            if not competes.all():
                alive, scores = alive[competes], scores[competes]
        best, names = _best(np.concatenate([best, scores]), np.concatenate([names, ids[part][alive]]), k)
    return best, names


def _exact_kind(weights: np.ndarray, postings: np.ndarray) -> type:
    """The fastest type of number in which every sum of products is exact."""
    most = float(np.abs(weights).max(initial=0)) * float(np.abs(postings).max(initial=0)) * len(postings)
    return np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64


def top_scores(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query ``query``, ``rank`` (from 1), ``id`` and ``score`` of the
    ``k`` vectors with the greatest inner product, ties to the smaller id.

    Both tables hold integer ids and vectors of whole numbers, whose products
    must fit in 64 bits. A query is not compared with the row of its own id; a
    missing component counts as zero, and rows without an id or a vector take no
    part. With fewer vectors than ``k`` there are fewer rows, and none for empty
    tables.

    Queries and vectors are cut into blocks, and each pair of blocks is a task of
    bounded size, so both tables may grow."""
    queries, vectors = (
        t.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null and vector is not null")
        for t in (queries, vectors)
    )
    shards, blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, SHARD), (queries, BLOCK)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # The blocks are small in bytes, but each is much work: they keep tasks of their own.
    asked = queries.select(every(shards).alias("shard"), dealt(blocks).alias("block"), "id", "vector").repartition(shards * blocks, "shard", "block")
    held = vectors.select(dealt(shards).alias("shard"), every(blocks).alias("block"), "id", "vector").repartition(shards * blocks, "shard", "block")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy().max() for t in (asked, held)), 1)
            weights, postings = _matrix(asked["vector"], width).T, _matrix(held["vector"], width)
            kind = _exact_kind(weights, postings)
            weights, postings, ids = weights.astype(kind), postings.astype(kind), held["id"].to_numpy()
            found = [(own, *best_of_shard(w, own, postings, ids, k)) for own, w in zip(asked["id"].to_pylist(), weights, strict=True)]
        columns = {
            "query": np.repeat([own for own, *_ in found], [len(s) for _, s, _ in found]) if found else [],
            "id": np.concatenate([ids for *_, ids in found]) if found else [],
            "score": np.concatenate([s for _, s, _ in found]) if found else [],
        }
        return pa.table({name: pa.array(np.asarray(values).astype(np.int64)) for name, values in columns.items()})

    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(search, "query bigint, id bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
