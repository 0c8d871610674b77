"""Exact top-k inner-product search, pruned by segment statistics from coarse to fine.

A vector is summed up by the mean and deviation of each of a few segments. For
two vectors, those give a lower bound of the distance between their segments and
with it an upper bound of the inner product. Pairs whose bound over few long
segments cannot reach the query's k-th best score are dropped, then those whose
bound over many short segments cannot; only the rest are multiplied out.

Components are compared as whole numbers, ``floor(scale * x)``, so scores are
exact and ties are real. Queries and vectors meet block by block: a first column
of blocks gives every query a k-th score to beat, and the other columns return
only what reaches it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.llm.common import stage

SEGMENTS = (4, 16)
QUERIES_PER_BLOCK, VECTORS_PER_BLOCK, LEAST_PER_BLOCK = 8_192, 65_536, 4_096
ROWS_AT_ONCE = 1_024
EXACT = float(1 << 53)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that the product of two rows bounds the vectors' inner product."""
    vectors = vectors.astype(np.float64, copy=False)
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    columns = [np.sqrt(part.shape[1]) * summary(part, axis=1) for part in parts for summary in (np.mean, np.std)]
    return np.stack(columns, 1) if columns else np.zeros((len(vectors), 1))


def _at_most(scores: np.ndarray) -> np.ndarray:
    """Scores as floats that are not above them."""
    rounded = scores.astype(np.float64)
    return np.where(np.abs(rounded) >= EXACT, np.nextafter(rounded, -np.inf), rounded)


def best_first(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best rows, highest score first, ties by smaller id."""
    order = np.lexsort((vec_id, -score, query))
    sorted_query = query[order]
    starts = np.flatnonzero(np.r_[True, sorted_query[1:] != sorted_query[:-1]]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, to_beat: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """The k best vectors for each query among those that can reach ``to_beat``: (query position, score, id)."""
    to_beat = to_beat.copy()
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    size_q, size_v = (np.sqrt((coarse**2).sum(1)) for coarse in levels[0])
    whole = np.int64 if vectors.dtype == object else vectors.dtype
    best = (np.zeros(0, np.int64), np.zeros(0, whole), np.zeros(0, np.int64))
    for at in range(0, len(vectors), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        for first in range(0, len(queries), ROWS_AT_ONCE):
            some = slice(first, first + ROWS_AT_ONCE)
            (coarse_q, coarse_v), (fine_q, fine_v) = levels
            bounds = coarse_q[some] @ coarse_v[part].T
            slack = 1 + 1e-9 * np.outer(size_q[some], size_v[part])  # for rounding in the bounds
            q, v = np.nonzero((bounds + slack >= to_beat[some, None]) & (query_ids[some, None] != ids[None, part]))
            q, v = q + first, v + at
            bounds = np.einsum("ij,ij->i", fine_q[q], fine_v[v])
            near = bounds + 1 + 1e-9 * size_q[q] * size_v[v] >= to_beat[q]
            q, v = q[near], v[near]
            scores = (queries[q] * vectors[v]).sum(1).astype(whole)
            enough = scores >= to_beat[q]
            best = tuple(np.concatenate(pair) for pair in zip(best, (q[enough], scores[enough], ids[v[enough]]), strict=True))
        keep = best_first(*best, k)
        best = tuple(column[keep] for column in best)
        full = np.bincount(best[0], minlength=len(queries)) == k
        last = np.r_[best[0][1:] != best[0][:-1], True] if len(keep) else np.zeros(0, bool)
        reached = last & full[best[0]]
        to_beat[best[0][reached]] = np.maximum(to_beat[best[0][reached]], _at_most(best[1][reached]))
    return best


def _whole_numbers(column: pa.ChunkedArray, count: int, scale: int) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    return np.floor(scale * flat.to_numpy(zero_copy_only=False).astype(np.float64)).reshape(count, -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer partners gets all of them. Rows take no part
    if their id or vector is null or a component is null or not finite; vectors
    of different lengths do not meet. Scores must fit a 64-bit integer.
    """
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col(id_col).isNotNull() & value.isNotNull() & finite)
    rows = sound.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"), F.size(value).alias("length"), is_query.alias("is_query"))
    total, asked = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    spread = min(vectors.sparkSession.sparkContext.defaultParallelism, -(-total // LEAST_PER_BLOCK))
    columns = max(1, spread, -(-total // VECTORS_PER_BLOCK))
    lines = max(1, -(-asked // QUERIES_PER_BLOCK))
    dealt = F.xxhash64("vec_id")
    candidates = rows.withColumn("column", F.pmod(dealt, F.lit(columns))).withColumn("line", F.explode(F.sequence(F.lit(0), F.lit(lines - 1))))
    queries = rows.where("is_query").select("vec_id", "vector", "length", F.pmod(dealt, F.lit(lines)).cast("int").alias("line"))

    def search(asked_for: pa.Table, stored: pa.Table) -> pa.Table:
        if asked_for.num_rows and stored.num_rows:
            wanted = _whole_numbers(asked_for.column("vector"), asked_for.num_rows, scale)
            known = _whole_numbers(stored.column("vector"), stored.num_rows, scale)
            if np.abs(wanted).max(initial=0) * np.abs(known).max(initial=0) * max(1, wanted.shape[1]) >= EXACT:
                wanted, known = (np.vectorize(int, otypes=[object])(x) for x in (wanted, known))
            query_ids, ids = (t.column("vec_id").to_numpy() for t in (asked_for, stored))
            to_beat = _at_most(asked_for.column("to_beat").to_numpy())
            q, scores, found = search_block(wanted, query_ids, np.nan_to_num(to_beat, nan=-np.inf), known, ids, k)
            return pa.table({"query_id": query_ids[q], "vec_id": found, "score": pa.array([int(s) for s in scores], pa.int64())})
        return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})

    def met(asked_for: DataFrame, stored: DataFrame) -> DataFrame:
        keys = ("length", "column", "line")
        asked_for = asked_for.toDF(*asked_for.columns)  # both sides come from the same rows
        return asked_for.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")

    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = met(queries.withColumn("column", F.lit(0).cast("long")).withColumn("to_beat", F.lit(None).cast("long")), candidates.where("column = 0"))
    first = stage(first, "first-scores")
    found = first
    if columns > 1:
        kth = first.withColumn("rank", F.row_number().over(place)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("to_beat"))
        others = queries.join(kth, "vec_id", "left").withColumn("column", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(columns - 1).cast("long"))))
        found = first.unionByName(met(others, candidates.where("column > 0")))
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
