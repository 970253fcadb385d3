"""Weighted rendezvous hashing over regions, racks and shards, using only DataFrame operations.

At each level of the tree, every child is scored with an exponential variate, derived from a hash of
the row key and the child's name, divided by the child's weight. The row is routed to the child with
the lowest score. Each shard therefore receives rows in proportion to its weight, and reweighting
only moves rows into or out of the subtrees whose weights changed.

An out-of-service shard keeps its position and weight in the tree. If it has the lowest score, the
next-best shard is used and the score difference is added as a penalty to its rack and region. The
exponential distribution is memoryless, so proportions stay exact, and enabling or disabling a shard
only moves that shard's rows.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.ordering import with_row_index

_LEVELS = ("region", "rack", "number")
_RANDOM_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack names only need to be unique within a region."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def even_layout(
    count: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a layout of ``count`` equally weighted shards, filling racks and regions in order.

    The last region is padded with out-of-service shards.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            in_service=n < count,
        )
        for n in range(math.ceil(count / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. Null is a valid key."""
    if not any(shard.in_service for shard in layout):
        raise ValueError("no shard is in service")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError("weights must be positive and finite")

    def compute_base_score(node: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), key, node["name"]), 64 - _RANDOM_BITS
        )
        return -F.log((bits + 0.5) / 2**_RANDOM_BITS) / node["weight"]

    def select_best_node(nodes: Column, levels_below: int) -> Column:
        def score_candidate(node: Column, index: Column) -> Column:
            score = compute_base_score(node) + compute_penalty(node, levels_below)
            return F.when(
                node["is_open"], F.struct(score.alias("time"), index.alias("place"))
            )

        return F.array_min(F.transform(nodes, score_candidate))

    def compute_penalty(node: Column, levels_below: int) -> Column:
        if not levels_below:
            return F.lit(0.0)
        min_score = F.array_min(F.transform(node["children"], compute_base_score))
        min_available_score = select_best_node(node["children"], levels_below - 1)[
            "time"
        ]
        return F.when(node["is_full"], 0.0).otherwise(min_available_score - min_score)

    def select_shard(nodes: Column, levels_below: int) -> Column:
        best_node = F.get(nodes, select_best_node(nodes, levels_below)["place"])
        if not levels_below:
            return best_node["number"]
        shard_numbers = F.transform(
            F.array(best_node), lambda n: select_shard(n["children"], levels_below - 1)
        )
        return shard_numbers[0]

    regions = F.from_json(F.lit(json.dumps(_build_nodes(layout, 0))), _nodes_schema(0))
    return select_shard(regions, len(_LEVELS) - 1)


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based index within its shard in a seeded order.

    Assignment depends only on the key, so identical texts with different keys may go to different
    shards. Rows with the same key, including null, get the same shard and consecutive slots.
    Existing ``shard`` and ``slot`` columns are replaced and all other columns are preserved. Empty
    input returns an empty DataFrame.
    """
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(F.col(key), layout, seed).alias("shard"),
        F.xxhash64(F.lit(seed), key).alias("turn"),
    )
    indexed_df = with_row_index(sharded_df, "shard", ["turn"], "slot")
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_nodes(shards: Sequence[Shard], level: int) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[
            json.dumps([getattr(shard, attr) for attr in _LEVELS[: level + 1]])
        ].append(shard)
    is_leaf = level == len(_LEVELS) - 1
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in node_shards),
            "is_open": any(shard.in_service for shard in node_shards),
            "is_full": all(shard.in_service for shard in node_shards),
        }
        | (
            {"number": node_shards[0].number}
            if is_leaf
            else {"children": _build_nodes(node_shards, level + 1)}
        )
        for name, node_shards in sorted(shards_by_node.items())
    ]


def _nodes_schema(level: int) -> str:
    last_field = (
        "number: int"
        if level == len(_LEVELS) - 1
        else f"children: {_nodes_schema(level + 1)}"
    )
    fields = f"name: string, weight: double, is_open: boolean, is_full: boolean, {last_field}"
    return f"array<struct<{fields}>>"
