"""Approximate maximum inner product search using multi-probe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product is equivalent to minimizing
distance (Bachrach et al., 2014). Vectors and queries are hash-partitioned into blocks. Each task indexes one block of
vectors, probes it with one block of queries, and ranks the merged candidates exactly. Bucket size is bounded by block
size, however many vectors are identical.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    row_number,
    xxhash64,
)

from faremart.errors import BadParameter
from faremart.llm import arrays
from faremart.llm.corpus import group_by_sized, deduplicate_by_key
from faremart.llm.multiprobe import BucketIndex, PStableLSH
from faremart.sources.scratch import materialize, materialize_measured

_FOUND = "query_id bigint, vec_id bigint, score double"
_TUNING_QUERIES = 256
_COMPONENT_BYTES = 4


@dataclass(frozen=True)
class _SearchPlan:
    """Search parameters. If ``hashes`` is None, the search is exhaustive."""

    k: int
    dimensions: int
    radius: float
    hashes: PStableLSH | None = None
    probes: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_size: int = 8192,
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, inner product ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. A query never matches its own id, and ties go to the smaller
    id. A query with fewer than ``k`` candidates falls back to exhaustive search, so it returns fewer rows only if
    there are not enough vectors. The slot width and probe count are tuned for the target ``recall`` on ``sample_size``
    vectors, but all vectors are indexed. Each block holds about ``block_values`` components.

    Vectors that are null or zero, or have a null or non-finite component, are dropped; shorter ones are zero-padded.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest vector. Other
    columns are ignored.
    """
    if k < 1 or not 0 < recall < 1 or sample_size <= k:
        raise BadParameter(
            "k must be positive and below sample_size, and recall between 0 and 1"
        )
    (vectors, vector_stats), (queries, query_stats) = _materialize_valid_vectors(
        vectors
    ), _materialize_valid_vectors(queries)
    if not vector_stats["rows"] or not query_stats["rows"]:
        return _select_top_k(vectors.sparkSession.createDataFrame([], _FOUND), k)
    exhaustive_plan = _SearchPlan(
        k,
        max(vector_stats["dimensions"], query_stats["dimensions"]),
        vector_stats["radius"],
    )

    def search(query_df: DataFrame, num_queries: int, plan: _SearchPlan) -> DataFrame:
        query_blocks, vector_blocks = (
            math.ceil(rows * plan.dimensions / block_values)
            for rows in (num_queries, vector_stats["rows"])
        )
        total_bytes = (
            (num_queries * vector_blocks + vector_stats["rows"] * query_blocks)
            * plan.dimensions
            * _COMPONENT_BYTES
        )
        query_groups = _group_by_tile(
            query_df,
            total_bytes,
            down=_assign_block_sql(query_blocks),
            across=_explode_blocks_sql(vector_blocks),
        )
        tiles = query_groups.cogroup(
            _group_by_tile(
                vectors,
                total_bytes,
                down=_explode_blocks_sql(query_blocks),
                across=_assign_block_sql(vector_blocks),
            )
        )
        return _select_top_k(
            tiles.applyInArrow(
                lambda left, right: _search_tile(left, right, plan), _FOUND
            ),
            k,
        )

    tuned_plan = _tune_search_plan(
        exhaustive_plan,
        _sample(vectors, sample_size),
        _sample(queries, _TUNING_QUERIES),
        recall,
    )
    results = materialize(search(queries, query_stats["rows"], tuned_plan))
    complete_ids = results.filter(col("rank") == k).selectExpr("query_id AS vec_id")
    num_incomplete = query_stats["rows"] - complete_ids.count()
    if not num_incomplete:
        return results
    fallback_results = search(
        queries.join(complete_ids, "vec_id", "left_anti"),
        num_incomplete,
        exhaustive_plan,
    )
    return results.join(complete_ids.toDF("query_id"), "query_id", "left_semi").union(
        fallback_results
    )


def _materialize_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    norm = expr(
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding").withColumn(
        "length", norm
    )
    return materialize_measured(
        vectors.filter("length > 0 AND length < double('inf')"),
        rows=count("*"),
        dimensions=F.max(F.size("embedding")),
        radius=F.max("length"),
    )


def _sample(vectors: DataFrame, size: int) -> pa.Table:
    sampled_ids = vectors.select("vec_id").orderBy(xxhash64("vec_id")).limit(size)
    return vectors.join(broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _assign_block_sql(num_blocks: int) -> str:
    return f"int(pmod(hash(vec_id), {num_blocks}))"


def _explode_blocks_sql(num_blocks: int) -> str:
    return f"explode(sequence(0, {num_blocks - 1}))"


def _group_by_tile(
    vectors: DataFrame, total_bytes: int, down: str, across: str
) -> GroupedData:
    return group_by_sized(
        vectors.selectExpr("*", f"{down} AS down", f"{across} AS across"),
        total_bytes,
        "down",
        "across",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(rows), dimensions))
    lengths = arrays.list_lengths(rows["embedding"])
    matrix[np.arange(dimensions) < lengths[:, None]] = arrays.flatten_lists(
        rows["embedding"]
    )
    return matrix


def _project_to_unit_sphere(
    matrix: np.ndarray, radius: float | np.ndarray
) -> np.ndarray:
    scaled = matrix / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _read_queries(
    queries: pa.Table, dimensions: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each query's id, vector and projection onto the unit sphere."""
    matrix = _to_matrix(queries, dimensions)
    unit_vectors = _project_to_unit_sphere(
        matrix, np.asarray(queries["length"])[:, None]
    )
    return list(zip(queries["vec_id"].to_pylist(), matrix, unit_vectors, strict=True))


def _tune_search_plan(
    plan: _SearchPlan, vectors: pa.Table, queries: pa.Table, recall: float
) -> _SearchPlan:
    """Find the smallest slot width, then the smallest probe count, that reaches the target recall on a sample.

    Neighbours are farther apart in a sample than in the full table, so recall on the full table is at least as high.
    """
    ids = np.asarray(vectors["vec_id"])
    matrix = _to_matrix(vectors, plan.dimensions)
    unit_vectors = _project_to_unit_sphere(matrix, plan.radius)
    ground_truth = []
    for query_id, query, unit_query in _read_queries(queries, plan.dimensions):
        nearest = np.argsort(-(matrix @ query))[: plan.k + 1]
        ground_truth.append(
            (unit_query, unit_vectors[nearest[ids[nearest] != query_id][: plan.k]])
        )
    distances = np.concatenate(
        [
            np.linalg.norm(nearest - unit_query, axis=1)
            for unit_query, nearest in ground_truth
        ]
    )
    if not len(distances):
        return plan
    width = max(np.quantile(distances, recall), 0.01)
    while True:
        lsh = PStableLSH(plan.dimensions + 1, width)
        probe_counts = np.sort(
            np.concatenate(
                [
                    lsh.probes_needed(unit_query, nearest)
                    for unit_query, nearest in ground_truth
                ]
            )
        )
        num_probes = probe_counts[math.ceil(recall * len(probe_counts)) - 1]
        if np.isfinite(num_probes):
            return _SearchPlan(
                plan.k, plan.dimensions, plan.radius, lsh, int(num_probes)
            )
        width *= 1.2


def _search_tile(queries: pa.Table, vectors: pa.Table, plan: _SearchPlan) -> pa.Table:
    ids = np.asarray(vectors["vec_id"])
    matrix = _to_matrix(vectors, plan.dimensions)
    index = plan.hashes and BucketIndex(
        plan.hashes.buckets(_project_to_unit_sphere(matrix, plan.radius))
    )
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, unit_query in (
        _read_queries(queries, plan.dimensions) if len(ids) else ()
    ):
        is_candidate = ids != query_id
        if index:
            is_candidate &= index.merged(plan.hashes.probes(unit_query, plan.probes))
        rows = np.flatnonzero(is_candidate)
        if len(rows) > plan.k:
            # The fast matrix product rounds differently from row to row, so use it only to prefilter candidates.
            approx_scores = matrix.take(rows, axis=0) @ query
            tolerance = 1e-12 * plan.radius * np.linalg.norm(query)
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -plan.k)[-plan.k] - tolerance
            ]
        scores = np.cumsum(matrix[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[rows], -scores))[: plan.k]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])
