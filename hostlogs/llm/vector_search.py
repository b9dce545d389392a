"""Exact top-k search by inner product over integer vectors.

Each task holds a block of candidates dimension by dimension. For a query it
adds up products a few dimensions at a time. What the rest can still add is at
most the product of the two remaining lengths, so candidates that can't reach
the k-th best score any more are dropped on the way. Nothing is approximate.

Queries go out in blocks of bounded size; each block meets all candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlogs.runtime import new_run_dir, write_and_reload

DIMENSION_BLOCK = 8
MIN_SURVIVORS = 256


def remaining_lengths(columns: np.ndarray) -> np.ndarray:
    """Row b: each vector's length over the dimensions from block b on."""
    squares = columns.astype(np.float64) ** 2
    blocks = np.add.reduceat(squares, np.arange(0, len(columns), DIMENSION_BLOCK), axis=0)
    return np.sqrt(np.cumsum(blocks[::-1], axis=0)[::-1])


def best_of_block(
    query: np.ndarray, query_id: int, columns: np.ndarray, lengths: np.ndarray, ids: np.ndarray, k: int, floor: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best candidates of a block, best first, ties to the smaller id.

    ``floor`` is a score that k others are known to reach; candidates below it may be left out.
    """
    rest = np.sqrt(np.cumsum((query.astype(np.float64) ** 2)[::-1])[::-1])
    alive = np.flatnonzero(ids != query_id)
    if floor is None and len(alive) > MIN_SURVIVORS:
        sample = np.sort(query @ columns[:, alive[:MIN_SURVIVORS]])
        floor = sample[-k] if k <= len(sample) else None
    scores = np.zeros(len(alive), np.int64)
    for block, start in enumerate(range(0, len(query), DIMENSION_BLOCK)):
        if floor is not None and block:
            # A relative margin covers the rounding of the lengths.
            most = scores + rest[start] * lengths[block, alive] * (1 + 1e-9) + 1e-6
            keep = most >= floor
            if keep.mean() < 0.8:
                alive, scores = alive[keep], scores[keep]
        part = slice(start, start + DIMENSION_BLOCK)
        scores = scores + query[part] @ (columns[part] if len(alive) == len(ids) else columns[part][:, alive])
    if len(scores) > k:
        limit = np.partition(scores, -k)[-k]
        alive, scores = alive[scores >= limit], scores[scores >= limit]
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][order], scores[order]


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v) with each component x as floor(scale * x), one row per id.

    Rows without an id or vector and vectors with a null or non-finite component
    are left out. Of different vectors under one id the greatest stays.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).filter(finite)
    return rows.select(F.col(id_col).alias("id"), scaled.alias("v")).groupBy("id").agg(F.max("v").alias("v"))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    queries_per_block: int = 4096,
) -> DataFrame:
    """The k best matches of each query among all other vectors of its length.

    ``is_query`` is a condition on the column ``id``. Returns (query_id, rank,
    vec_id, score), rank from 1, ties to the smaller id; fewer rows where fewer
    vectors exist. Other columns of ``vectors`` are ignored.
    """
    spark = vectors.sparkSession
    rows = write_and_reload(integer_vectors(vectors, id_col, vector_col, scale), "vectors")
    queries = rows.filter(is_query)
    n_blocks = -(-queries.count() // queries_per_block)
    out = new_run_dir(spark, "top-k")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for number in range(n_blocks):
        block = queries.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).collect()
        found = rows.mapInArrow(_searcher([(r.id, np.array(r.v, np.int64)) for r in block], k), schema)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank").write.mode("append").parquet(out)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return spark.read.schema(schema).parquet(out).select("query_id", rank.alias("rank"), "vec_id", "score")


def _searcher(queries: list[tuple[int, np.ndarray]], k: int):
    """The task that meets one block of queries with its candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            sizes = np.array([len(v) for v in batch["v"]])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                ids = part["id"].to_numpy()
                columns = np.ascontiguousarray(part["v"].flatten().to_numpy().reshape(len(ids), size).T)
                lengths = remaining_lengths(columns) if size else np.zeros((0, len(ids)))
                for query_id, query in queries:
                    if len(query) != size:
                        continue
                    old = best.get(query_id)
                    floor = old[1][-1] if old and len(old[1]) == k else None
                    new = best_of_block(query, query_id, columns, lengths, ids, k, floor)
                    if old:
                        new = tuple(np.concatenate(x) for x in zip(old, new, strict=True))
                        order = np.lexsort((new[0], -new[1]))[:k]
                        new = (new[0][order], new[1][order])
                    best[query_id] = new
        counts = [len(ids) for ids, _ in best.values()]
        if sum(counts):
            found = [np.concatenate(x).astype(np.int64) for x in zip(*best.values(), strict=True)]
            names = np.repeat(np.fromiter(best, np.int64, len(best)), counts)
            yield pa.record_batch([pa.array(x) for x in (names, *found)], names=["query_id", "vec_id", "score"])

    return run
