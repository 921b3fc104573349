"""Exact top-k search by integer inner product, for any number of queries and vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.arrays import flatten_list_array
from waybill.llm.search.branch_and_bound import VerticalBlock
from waybill.llm.tasks import prepare_workers


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    exclude_own: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` vectors, or all of them if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantised to
    ``floor(scale * x)``, so scores are exact integers. Ties are broken by ascending id. With ``exclude_own``, rows
    with the query's own id are excluded from its results.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Short vectors are zero-padded,
    and scores are clamped to the int64 range. Duplicate rows in ``vectors`` are matched separately. Duplicate queries
    are deduplicated, and different queries that share an id are ranked separately.

    Both sides are hash-partitioned into blocks of about ``block_values`` components, with salting to spread identical
    vectors. Each task searches one vector block for one query block and emits at most ``k`` rows per query. Nothing is
    broadcast.
    """
    prepare_workers(vectors.sparkSession)
    queries = _select_valid_vectors(queries).distinct()
    vectors = _select_valid_vectors(vectors)
    n_query_blocks = _block_count(queries, block_values)
    n_vector_blocks = _block_count(vectors, block_values)

    def search_block(asked: pa.Table, stored: pa.Table) -> pa.Table:
        return _search_block(asked, stored, k, scale, exclude_own)

    tiled_queries = queries.withColumns(
        {"query_block": _block_id(n_query_blocks), "variant": F.xxhash64("embedding")}
    ).withColumn("vector_block", _explode_block_ids(n_vector_blocks))
    tiled_vectors = vectors.withColumn(
        "vector_block", _block_id(n_vector_blocks, F.spark_partition_id())
    ).withColumn("query_block", _explode_block_ids(n_query_blocks))
    tile_keys = ("query_block", "vector_block")
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(tiled_vectors.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search_block, "query_id long, variant long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return typed.toDF("vec_id", "embedding").dropna()


def _block_count(df: DataFrame, block_values: int) -> int:
    n_values = df.agg(F.sum(F.size("embedding") + 1)).first()[0] or 1
    return math.ceil(n_values / block_values)


def _block_id(n_blocks: int, *salt: Column) -> Column:
    return F.pmod(F.hash("vec_id", "embedding", *salt), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _quantise(table: pa.Table, scale: int, width: int) -> tuple[pa.Table, np.ndarray]:
    """Return the rows with all-finite components and their quantised vectors. Null components arrive as NaN."""
    values, lengths = flatten_list_array(table["embedding"])
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = np.floor(values * scale)
    is_finite = np.isfinite(matrix).all(axis=1)
    return table.filter(is_finite), matrix[is_finite]


def _cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to the fastest type that holds any difference of partial scores exactly: float64, int64 or Python int."""
    max_score = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in matrices
    )
    if max_score < 2**51:
        return list(matrices)
    if max_score < 2**61:
        return [matrix.astype(np.int64) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


@np.errstate(over="ignore", invalid="ignore")
def _search_block(
    asked: pa.Table, stored: pa.Table, k: int, scale: int, exclude_own: bool
) -> pa.Table:
    width = max(
        flatten_list_array(table["embedding"])[1].max(initial=0)
        for table in (asked, stored)
    )
    asked, queries = _quantise(asked, scale, width)
    stored, vectors = _quantise(stored, scale, width)
    queries, vectors = _cast_to_exact_dtype(queries, vectors)
    block = VerticalBlock(stored["vec_id"].to_numpy(), vectors)
    results = [np.empty((4, 0), np.int64)]
    for query_id, variant, query in zip(
        asked["vec_id"].to_pylist(), asked["variant"].to_pylist(), queries
    ):
        ids, scores = block.top_k(query, k, query_id if exclude_own else None)
        scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        results.append(np.stack(np.broadcast_arrays(query_id, variant, ids, scores)))
    return pa.table(
        list(np.hstack(results)), names=["query_id", "variant", "vec_id", "score"]
    )
