"""Approximate nearest neighbour search over unit vectors, with a measured recall target.

Each locality-sensitive hashing (LSH) index builds a vector's hash code from its nearest direction
in each of several sets of random directions. Vectors are sorted by code and split into cells of
bounded size, and each cell is searched by brute force, so one index takes linear work. Independent
indexes are added until the recall, measured against an exact search for a sample, meets the target.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.sources.workspace import materialize, release

SAMPLE_SIZE = 1_000

_CELL_ROWS = 4_096
_CELLS_PER_TASK = 8
_MAX_INDEXES_AT_ONCE = 8
_LEVELS = 15
_BITS_PER_LEVEL = 4
# With single-precision vectors, similarities closer than this may be ranked in any order.
_NOISE = 1e-6

_NEIGHBOUR_SCHEMA = "id long, neighbour long, similarity double"

Batches = Iterator[pa.RecordBatch]

log = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors_df: DataFrame,
    count: int,
    recall: float = 0.95,
    tolerance: float = 0.05,
    seed: int = 0,
    cell_rows: int = _CELL_ROWS,
) -> DataFrame:
    """Return ``count`` neighbours per ``id``, with their ``similarity`` and 1-based rank ``place``.

    ``vectors_df`` is a materialized DataFrame of ``id`` and ``vector``, a unit-norm
    ``array<float>``. For a sample of ``SAMPLE_SIZE`` vectors, at least a fraction ``recall`` of the
    result rows have a similarity within ``tolerance`` of the exact result at the same rank.
    """
    if not 0 <= recall <= 1 or tolerance < 0 or cell_rows <= count:
        raise ValueError(
            "recall must be a share, tolerance at least 0 and cell_rows above count"
        )
    vectors_df = vectors_df.select("id", "vector")
    num_vectors = vectors_df.count()
    neighbours_df = materialize(
        _rank_neighbours(
            vectors_df.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), count
        )
    )
    if num_vectors < 2:
        return neighbours_df
    ground_truth_df = materialize(_search_exact(vectors_df, count, seed))
    num_indexes = 0
    while True:
        new_indexes = range(
            num_indexes, num_indexes + min(max(num_indexes, 1), _MAX_INDEXES_AT_ONCE)
        )
        hashed_df = vectors_df.mapInArrow(
            partial(_hash_vectors, [(seed, index) for index in new_indexes]),
            "id long, vector array<float>, index int, code long",
        )
        num_partitions = math.ceil(
            num_vectors * len(new_indexes) / (cell_rows * _CELLS_PER_TASK)
        )
        sort_keys = "index", "code", F.xxhash64("index", "id")
        cells_df = hashed_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        candidates_df = cells_df.mapInArrow(
            partial(_search_cells, count, cell_rows), _NEIGHBOUR_SCHEMA
        )
        deduplicated_df = candidates_df.union(
            neighbours_df.drop("place")
        ).dropDuplicates(["id", "neighbour"])
        previous_df = neighbours_df
        neighbours_df = materialize(_rank_neighbours(deduplicated_df, count))
        num_indexes = new_indexes.stop
        release(previous_df)
        measured_recall = _compute_recall(
            neighbours_df, ground_truth_df, tolerance + _NOISE
        )
        log.info("with %d indexes the recall is %.3f", num_indexes, measured_recall)
        if measured_recall >= recall and neighbours_df.count() == num_vectors * min(
            count, num_vectors - 1
        ):
            return neighbours_df


def _rank_neighbours(candidates_df: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    return candidates_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= count
    )


def _search_exact(vectors_df: DataFrame, count: int, seed: int) -> DataFrame:
    sample = (
        vectors_df.orderBy(F.xxhash64(F.lit(seed), "id")).limit(SAMPLE_SIZE).toArrow()
    )

    def search_batches(batches: Batches) -> Batches:
        return (
            _find_top_matches(sample, batch, count)
            for batch in batches
            if batch.num_rows
        )

    ranked_df = _rank_neighbours(
        vectors_df.mapInArrow(search_batches, _NEIGHBOUR_SCHEMA), count
    )
    return ranked_df.select("id", "place", F.col("similarity").alias("best"))


def _compute_recall(
    neighbours_df: DataFrame, ground_truth_df: DataFrame, tolerance: float
) -> float:
    joined_df = neighbours_df.join(F.broadcast(ground_truth_df), ["id", "place"])
    within_tolerance_df = joined_df.filter(
        F.col("similarity") >= F.col("best") - tolerance
    )
    return within_tolerance_df.count() / ground_truth_df.count()


def _hash_vectors(seeds: list[tuple[int, int]], batches: Batches) -> Batches:
    for batch in filter(len, batches):
        vectors = _as_matrix(batch)
        for seed in seeds:
            shape = vectors.shape[1], _LEVELS << _BITS_PER_LEVEL
            directions = np.random.default_rng(seed).standard_normal(shape, np.float32)
            nearest = (
                (vectors @ directions).reshape(len(vectors), _LEVELS, -1).argmax(axis=2)
            )
            codes = (nearest << _BITS_PER_LEVEL * np.arange(_LEVELS)).sum(axis=1)
            index = np.full(len(vectors), seed[1], np.int32)
            yield pa.record_batch(
                [*batch.columns, index, codes], ["id", "vector", "index", "code"]
            )


def _search_cells(count: int, cell_rows: int, batches: Batches) -> Batches:
    """Search each index in cells of consecutive rows, merging any remainder into the last cell."""
    buffer = None
    for batch in batches:
        for index in pc.unique(batch["index"]):
            rows = batch.filter(pc.equal(batch["index"], index))
            if buffer and buffer["index"][0] != index:
                yield _find_top_matches(buffer, buffer, count)
                buffer = None
            buffer = pa.concat_batches([buffer, rows]) if buffer else rows
            while len(buffer) >= 2 * cell_rows:
                cell = buffer[:cell_rows]
                buffer = buffer[cell_rows:]
                yield _find_top_matches(cell, cell, count)
    if buffer:
        yield _find_top_matches(buffer, buffer, count)


def _find_top_matches(
    queries: pa.Table | pa.RecordBatch, targets: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    """Return the most similar targets per query, selecting one extra to allow for a self-match."""
    query_vectors = _as_matrix(queries)
    target_vectors = _as_matrix(targets)
    top_indices = np.empty(
        (len(query_vectors), min(count + 1, len(target_vectors))), np.int64
    )
    chunk_size = max(1, 2**18 // len(target_vectors))
    for start in range(0, len(query_vectors), chunk_size):
        dot_products = query_vectors[start : start + chunk_size] @ target_vectors.T
        for rank in range(top_indices.shape[1]):
            top_indices[start : start + chunk_size, rank] = best_indices = (
                dot_products.argmax(axis=1)
            )
            dot_products[np.arange(len(best_indices)), best_indices] = -np.inf
    similarities = np.einsum(
        "rd,rpd->rp", query_vectors, target_vectors[top_indices], dtype=np.float64
    ).ravel()
    query_ids = queries["id"].to_numpy().repeat(top_indices.shape[1])
    neighbour_ids = targets["id"].to_numpy()[top_indices.ravel()]
    matches = pa.record_batch(
        {"id": query_ids, "neighbour": neighbour_ids, "similarity": similarities}
    )
    return matches.filter(query_ids != neighbour_ids)


def _as_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
