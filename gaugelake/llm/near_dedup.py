"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Documents with identical shingle sets are joined through one representative. The sets are assigned
to candidate groups, and each group is searched with a signature tree. A group too large for one
task is split into blocks. A first pass within each block merges most near-duplicates. A second pass
compares pairs of blocks, skipping only those already merged or whose set sizes rule out a match.

Shingles are compared by their 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import (
    Batches,
    RaggedArray,
    column_to_numpy,
    find_run_bounds,
    rebatch_by_group,
)
from gaugelake.llm.hashing import shingle_sets
from gaugelake.llm.neighbourhoods import (
    TEXT_BATCH_BYTES,
    find_candidate_groups,
    build_shingle_profiles,
)
from gaugelake.llm.signature_tree import DisjointSets, SignatureSearch
from gaugelake.llm.tables import (
    IDENTITY_COLUMNS,
    select_identity_and_content,
    null_safe_join,
    kept_rows,
    materialise_lookup,
    estimate_task_count,
)
from gaugelake.operators.components import connected_components
from gaugelake.sources.workspace import materialize

# Fixed overhead added to each set's shingle count, which bounds the number of sets in a block.
_SET_WEIGHT = 256
_WEIGHT_PER_TASK = 4 * 2**20
_LINKS_PER_TASK = 500_000

# Kinds of sets in an oversized candidate group. Only ``_EARLY`` is compared with its own kind.
_EARLY, _LATE, _UNITED = range(3)

_LINKS_SCHEMA = "one long, other long, overlap long, union long"


class JaccardJoinResult(NamedTuple):
    """The output tables of ``jaccard_join``.

    ``documents`` has one row per input row: ``doc_id, n_shingles, component_id, set_id, kept,
    text_hash``. Rows with the same non-empty shingle set share a ``set_id``, their minimum id.
    ``links`` has ``set_id, other_set_id, overlap, union`` for linked pairs of sets.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    every_link: bool = False,
    block_shingles: int = 2**18,
) -> JaccardJoinResult:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``component_id`` is the minimum id in a connected component, and one row with that id is marked
    ``kept`` per component. By default ``links`` holds only enough links to span each component. With
    ``every_link`` it holds all of them, at a cost quadratic in the size of a near-duplicate cluster.

    Null texts and texts without words have empty sets and match nothing. Long texts are not
    truncated. The threshold is inclusive. Duplicate rows match like any other copies, but sharing
    an id alone is not a match. A null id labels a component only if it has no other id. Other
    columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    search = _SimilaritySearch(
        Fraction(threshold).limit_denominator(), width, every_link, block_shingles
    )
    texts_df = select_identity_and_content(docs)
    profiles_df = build_shingle_profiles(texts_df, search.threshold, width)
    sets_df = materialize(
        profiles_df.filter(F.col("n_shingles") > 0)
        .groupBy("set_key", "set_check", "n_shingles")
        .agg(_min_identity_row())
        .select("set_key", "set_check", "n_shingles", "least.*")
    )
    links_df, labels_df = search.run(
        texts_df, sets_df.join(find_candidate_groups(profiles_df), "set_key")
    )
    return JaccardJoinResult(
        _assign_components(profiles_df, sets_df, labels_df),
        _resolve_link_ids(links_df, sets_df),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, with all its columns."""
    return kept_rows(docs, jaccard_join(docs, **options).documents)


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: Fraction
    width: int
    every_link: bool
    block_shingles: int

    def run(
        self, texts_df: DataFrame, candidates_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the links between nodes and the component ``label`` of each linked ``node``."""
        candidates_df = materialize(
            candidates_df.withColumn("weight", F.col("n_shingles") + _SET_WEIGHT)
        )
        needs_search = (F.count("*") > 1) & F.bool_or("is_early")
        group_sizes_df = candidates_df.groupBy("leader").agg(
            self._blocks(), needs_search.alias("is_searched")
        )
        members_df = materialize(
            candidates_df.join(
                materialise_lookup(group_sizes_df.filter("is_searched")), "leader"
            )
        )
        member_keys_df = materialise_lookup(
            members_df.select("node", *IDENTITY_COLUMNS).distinct()
        )
        contents_df = materialize(
            null_safe_join(texts_df, member_keys_df, IDENTITY_COLUMNS)
            .select("node", "content")
            .distinct()
        )

        links_df = self._links(self._own_blocks(members_df), contents_df)
        labels_df = _find_connected_components(links_df)
        oversized_df = members_df.filter(F.col("blocks") > 1).drop("blocks")
        if oversized_df.isEmpty():
            return links_df, labels_df
        new_links_df = self._links(
            self._block_pairs(oversized_df, labels_df), contents_df
        )
        if new_links_df.isEmpty():
            return links_df, labels_df
        return links_df.union(new_links_df), _find_connected_components(
            links_df.union(new_links_df)
        )

    def _blocks(self) -> Column:
        n_blocks = F.ceil(F.sum("weight") / self.block_shingles)
        return F.least(n_blocks, F.count("*")).alias("blocks")

    def _own_blocks(self, members_df: DataFrame) -> DataFrame:
        """Hash sets into blocks, twice for oversized groups so their clusters overlap and merge."""
        salt = F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
        block = F.pmod(F.xxhash64("set_key", "deal"), F.col("blocks"))
        return members_df.withColumn("deal", salt).select(
            "node",
            "weight",
            F.xxhash64("leader", "deal", block).alias("tile"),
            F.lit(False).alias("is_across"),
            F.col("node").alias("label"),
        )

    def _block_pairs(self, oversized_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks that may contain an undiscovered link."""
        size_bucket = F.floor(F.log2("n_shingles") * 2)
        classified_df = self._with_kinds(oversized_df, labels_df)
        members_df = materialize(
            classified_df.withColumn("cell", size_bucket * 3 + F.col("kind"))
        )
        cells_df = members_df.groupBy("leader", "cell", "kind").agg(
            self._blocks(),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
        # The list stays small: a candidate group has at most six cells per doubling of the set size.
        cell_lists_df = cells_df.groupBy("leader").agg(
            F.collect_list(F.struct("*")).alias("all")
        )
        candidate_cells = F.filter(
            "all", lambda cell: self._may_meet(F.col("own"), cell)
        )
        cell_pairs_df = cell_lists_df.select(
            "all", F.explode("all").alias("own")
        ).select(
            "own.leader",
            "own.cell",
            "own.blocks",
            F.explode(candidate_cells).alias("partner"),
        )
        paired_df = members_df.join(
            materialise_lookup(cell_pairs_df), ["leader", "cell"]
        )
        paired_df = paired_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("partner.blocks") - 1))
        )
        own_block = F.array("cell", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
        other_block = F.array("partner.cell", "block")
        tile = F.xxhash64(
            "leader",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        )
        is_right = (own_block > other_block).alias("is_across")
        return materialize(
            paired_df.select("node", "weight", tile.alias("tile"), is_right, "label")
        )

    def _with_kinds(self, oversized_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        members_df = oversized_df.join(labels_df, "node", "left")
        members_df = members_df.withColumn("label", F.coalesce("label", "node"))
        kind = F.when(F.col("is_early"), _EARLY).otherwise(_LATE)
        if self.every_link:
            return members_df.withColumn("kind", kind)
        component_sizes_df = members_df.groupBy("leader", "label").count()
        largest_df = component_sizes_df.groupBy("leader").agg(
            F.max_by("label", "count").alias("largest")
        )
        kind = F.when(F.col("label") == F.col("largest"), _UNITED).otherwise(kind)
        return members_df.join(materialise_lookup(largest_df), "leader").withColumn(
            "kind", kind
        )

    def _may_meet(self, left_cell: Column, right_cell: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = F.least(left_cell["largest"], right_cell["largest"])
        min_union = F.greatest(left_cell["smallest"], right_cell["smallest"])
        kinds_compatible = (left_cell["kind"] == _EARLY) | (
            left_cell["kind"] != right_cell["kind"]
        )
        return kinds_compatible & (denominator * max_overlap >= numerator * min_union)

    def _links(self, tiles_df: DataFrame, contents_df: DataFrame) -> DataFrame:
        n_partitions = estimate_task_count(
            tiles_df, tiles_df.agg(F.sum("weight")).first()[0] or 0, _WEIGHT_PER_TASK
        )
        tile_contents_df = contents_df.join(
            materialise_lookup(tiles_df.drop("weight")), "node"
        )
        sorted_df = tile_contents_df.repartition(
            n_partitions, "tile"
        ).sortWithinPartitions("tile")
        search_args = self.threshold, self.width, self.every_link
        return materialize(
            sorted_df.mapInArrow(
                lambda batches: _search_tiles(batches, *search_args), _LINKS_SCHEMA
            )
        )


def _search_tiles(
    batches: Batches, threshold: Fraction, width: int, every_link: bool
) -> Batches:
    for batch in rebatch_by_group(batches, "tile", "content", TEXT_BATCH_BYTES):
        sets = shingle_sets(RaggedArray.of_binary(batch["content"]), width)
        nodes, labels, is_right = (
            column_to_numpy(batch, c) for c in ("node", "label", "is_across")
        )
        link_rows = []
        for rows in RaggedArray(
            np.arange(len(batch)), find_run_bounds(column_to_numpy(batch, "tile"))
        ):
            tile_labels = None if every_link else labels[rows].tolist()
            search = SignatureSearch(sets.take(rows), threshold, tile_labels)
            left = np.flatnonzero(~is_right[rows])
            right = np.flatnonzero(is_right[rows])
            if len(left):
                links = (
                    search.between(left, right) if len(right) else search.within(left)
                )
                link_rows += [
                    (*nodes[rows[list(link[:2])]], *link[2:]) for link in links
                ]
        columns = np.array(link_rows, np.int64).reshape(-1, 4).T
        yield pa.record_batch(list(columns), ["one", "other", "overlap", "union"])


def _find_connected_components(links_df: DataFrame) -> DataFrame:
    """Label components, first contracting a bounded set of edges per task to save shuffle rounds."""
    n_partitions = max(1, math.ceil(links_df.count() / _LINKS_PER_TASK))
    edges_df = links_df.select("one", "other").coalesce(n_partitions)
    contracted_df = materialize(
        edges_df.mapInArrow(_contract_edges, "one long, other long")
    )
    return materialise_lookup(connected_components(contracted_df).toDF("node", "label"))


def _contract_edges(batches: Batches) -> Batches:
    components = DisjointSets()
    for batch in batches:
        for src, dst in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
            components.unite(src, dst)
    if nodes := list(components.parents):
        yield pa.record_batch(
            {"one": nodes, "other": [components.find(node) for node in nodes]}
        )


def _min_identity_row() -> Column:
    return F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), *IDENTITY_COLUMNS, "node")
    ).alias("least")


def _assign_components(
    profiles_df: DataFrame, sets_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    representatives_df = materialise_lookup(
        sets_df.join(labels_df, "node").groupBy("label").agg(_min_identity_row())
    )
    set_components_df = sets_df.join(
        labels_df.join(representatives_df, "label"), "node", "left"
    ).select(
        "set_key",
        "set_check",
        F.col("doc_id").alias("set_id"),
        F.coalesce("least.doc_id", "doc_id").alias("head_id"),
        F.coalesce("least.node", "node").alias("head_node"),
    )
    return profiles_df.join(
        materialise_lookup(set_components_df), ["set_key", "set_check"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("head_id", "doc_id").alias("component_id"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
        (F.coalesce("head_node", "node") == F.col("node")).alias("kept"),
        "text_hash",
    )


def _resolve_link_ids(links_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    ids_df = sets_df.select("node", "doc_id")
    resolved_df = links_df.select(*endpoints, "overlap", "union").distinct()
    resolved_df = resolved_df.join(ids_df.toDF("one", "a"), "one").join(
        ids_df.toDF("other", "b"), "other"
    )
    id_pair = F.array_sort(F.array("a", "b"))
    return resolved_df.select(
        id_pair[0].alias("set_id"), id_pair[1].alias("other_set_id"), "overlap", "union"
    )
