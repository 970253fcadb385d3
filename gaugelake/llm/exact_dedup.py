"""Sort-based exact deduplication.

The corpus is range-partitioned on a key derived from the normalised bytes. Spark's external sort
makes equal texts adjacent, and each text is compared in full with the previous one. A partition
boundary may fall inside a duplicate group, so even a very large group is spread across tasks. The
two boundary groups of each partition are then merged across partitions, again by full text.
"""

import hashlib
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import (
    Batches,
    RaggedArray,
    select_and_append_columns,
    find_run_bounds,
    rebatch_by_size,
)
from gaugelake.llm.hashing import lower_ascii
from gaugelake.llm.tables import (
    IDENTITY_COLUMNS,
    select_identity_and_content,
    kept_rows,
    materialise_lookup,
)
from gaugelake.sources.workspace import materialize

# The partition key is a text prefix of this many bytes plus a hash of the full text, which keeps
# the range partitioner's sample small.
_SPLITTER_BYTES = 48
_BATCH_BYTES = 4 * 2**20

_SORTED_SCHEMA = (
    "doc_id long, text_hash long, text_sha256 string, run long, keep_id long, keep_hash long, "
    "group_size long, kept boolean, edge_content binary"
)

KeepStrategy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs_df: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = True
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for each input row.

    Texts are compared byte for byte, after ASCII lowercasing if ``fold_case`` is set. Exactly one
    row per duplicate group is kept, the one with the smallest or largest id, even if rows repeat.
    Null text is treated as empty, and a null id is kept only if its group has no non-null id. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    texts_df = select_identity_and_content(docs_df)
    if fold_case:
        texts_df = texts_df.mapInArrow(_lowercase_batches, texts_df.schema)
    prefix = F.substring("content", 1, _SPLITTER_BYTES)
    texts_df = texts_df.withColumn(
        "cut", F.concat(prefix, F.unhex(F.hex(F.xxhash64("content"))))
    )
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    partitioned_df = texts_df.repartitionByRange("cut", "doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("content", id_order, "text_hash")
    runs_df = materialize(sorted_df.mapInArrow(_find_duplicate_runs, _SORTED_SCHEMA))

    joined_df = runs_df.join(
        materialise_lookup(_merge_boundary_groups(runs_df, keep)), "run", "left"
    )
    is_boundary_run = F.col("whole_size").isNotNull()
    return joined_df.select(
        "doc_id",
        F.when(is_boundary_run, F.col("best.keep_id"))
        .otherwise(F.col("keep_id"))
        .alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (
            F.col("kept") & (~is_boundary_run | (F.col("best.run") == F.col("run")))
        ).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = True
) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all input columns."""
    return kept_rows(docs_df, find_exact_duplicates(docs_df, keep, fold_case))


def _merge_boundary_groups(runs_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Return the global group size and the row to keep for each run at a partition boundary."""
    id_rank = F.col("keep_id") if keep == "smallest" else F.bitwise_not("keep_id")
    sort_key = F.struct(F.col("keep_id").isNull(), id_rank, "keep_hash", "run")
    boundary_df = runs_df.filter(F.col("edge_content").isNotNull())
    groups_df = boundary_df.groupBy("edge_content").agg(
        F.collect_list("run").alias("runs"),
        F.sum("group_size").alias("whole_size"),
        F.min_by(F.struct("keep_id", "run"), sort_key).alias("best"),
    )
    return groups_df.select(F.explode("runs").alias("run"), "whole_size", "best")


def _lowercase_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "content", _BATCH_BYTES):
        texts = RaggedArray.of_binary(batch["content"])
        lowercased = RaggedArray(lower_ascii(texts.values), texts.bounds)
        yield select_and_append_columns(
            batch, IDENTITY_COLUMNS, content=lowercased.to_binary()
        )


def _find_duplicate_runs(batches: Batches) -> Batches:
    """Find runs of equal texts in a sorted partition, retaining only three texts across batches."""
    output_batches, boundaries, last_text = [], [], None
    run_count = 0
    for batch in rebatch_by_size(batches, "content", _BATCH_BYTES):
        texts = batch["content"].to_pylist()
        is_run_start = [
            text != previous for text, previous in zip(texts, [last_text, *texts])
        ]
        run_ids = run_count - 1 + np.cumsum(is_run_start)
        digests = [hashlib.sha256(text).hexdigest() for text in texts]
        output_batches.append(
            select_and_append_columns(
                batch, IDENTITY_COLUMNS, text_sha256=digests, run=run_ids
            )
        )
        for partition_key in pc.min_max(batch["cut"]).values():
            row_index = pc.index(batch["cut"], partition_key).as_py()
            boundaries.append(
                (partition_key.as_py(), run_ids[row_index], texts[row_index])
            )
        boundaries, last_text, run_count = (
            [min(boundaries), max(boundaries)],
            texts[-1],
            run_ids[-1] + 1,
        )
    if output_batches:
        boundary_texts = {run_id: text for _, run_id, text in boundaries}
        yield from _with_dedup_columns(
            pa.Table.from_batches(output_batches), boundary_texts
        ).to_batches()


def _with_dedup_columns(table: pa.Table, boundary_texts: dict[int, bytes]) -> pa.Table:
    run_ids = table["run"].to_numpy()
    bounds = find_run_bounds(run_ids)
    run_starts = bounds[run_ids]
    boundary_content = [None] * len(run_ids)
    for run_id, text in boundary_texts.items():
        boundary_content[bounds[run_id]] = text
    dedup_columns = {
        "run": run_ids + (TaskContext.get().partitionId() << 32),
        "keep_id": table["doc_id"].take(run_starts),
        "keep_hash": table["text_hash"].take(run_starts),
        "group_size": np.diff(bounds)[run_ids],
        "kept": run_starts == np.arange(len(run_ids)),
        "edge_content": pa.array(boundary_content, pa.binary()),
    }
    return pa.table(
        {name: table[name] for name in (*IDENTITY_COLUMNS, "text_sha256")}
        | dedup_columns
    )
