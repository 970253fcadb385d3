"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated into pools by their set of sources, and a minimum-cost flow decides how
many tokens each pool allocates to each source. A pool's documents are then concatenated in a seeded
order, and its sources get consecutive offset ranges that wrap around at the end. A document is
assigned to the range containing its midpoint, so none repeats until its whole pool has been sampled.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.expressions import WORD_PATTERN, null_to_empty
from gaugelake.llm.ordering import with_exclusive_prefix_sum
from gaugelake.llm.quotas import Pool, Source, capped_targets, min_cost_max_flow
from gaugelake.llm.tables import (
    IDENTITY_COLUMNS,
    null_safe_join,
    materialise_lookup,
    text_hash,
)
from gaugelake.sources.workspace import materialize

MAX_POOLS = 100_000

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_ALLOCATIONS_SCHEMA = (
    "array<struct<pool: array<string>, pool_size: long, source: string, source_size: long, "
    "target: double, start: long, end: long>>"
)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to sample for each of its sources.

    Returns ``doc_id, size, source_size, target, taken, source, copies, text_hash, pool``, with
    sizes in words. ``sources`` is an array of each row's sources and defaults to just ``source``.
    ``weights`` maps sources to weights, or is a callable that builds the mapping from the observed
    sources, sorted by code point with null last. Targets sum to ``share`` of the total word count,
    subject to a cap of ``max_repeats`` copies per document. Each source meets its target to within
    one document per pool, unless it competes for too few shared documents.

    Null is a valid source, and rows with no sources belong to it. Sources without a weight
    contribute nothing. Null and empty texts are never sampled, and long texts are never split.
    Duplicate rows and rows with null ids count as separate documents. Other columns are ignored,
    and empty input gives empty output. Raises ``ValueError`` if there are more than ``MAX_POOLS``
    distinct sets of sources.
    """
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    sized_df = materialize(
        docs.select("doc_id", text_hash(), _pool_key(sources), word_count.alias("size"))
    )
    allocations = _allocate_pool_ranges(
        _collect_pools(sized_df), weights, share, max_repeats
    )
    allocation_rows = F.inline(
        F.from_json(F.lit(json.dumps(allocations)), _ALLOCATIONS_SCHEMA)
    )
    allocations_df = F.broadcast(
        docs.sparkSession.range(1, numPartitions=1).select(allocation_rows)
    )

    shuffled_df = sized_df.withColumn(
        "turn", F.xxhash64(F.lit(seed), *IDENTITY_COLUMNS)
    )
    offsets_df = with_exclusive_prefix_sum(
        shuffled_df, "pool", ["turn", *IDENTITY_COLUMNS], "size", "position"
    )
    copies = F.when(
        F.col("size") > 0, _copies_before_offset("end") - _copies_before_offset("start")
    ).otherwise(0)
    return offsets_df.join(allocations_df, "pool").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "text_hash",
        "pool",
    )


def build_mixed_corpus(
    docs: DataFrame, weights: Weights, sources: Column | None = None, **options
) -> DataFrame:
    """Return each row, with all its columns, as many times as ``mix_sources`` samples it.

    Rows with the same id, text and sources are indistinguishable to the sampler, so the one whose
    JSON sorts first represents them all.
    """
    join_keys = [*IDENTITY_COLUMNS, "pool"]
    grouped_mix = mix_sources(docs, weights, sources, **options).groupBy(*join_keys)
    is_duplicate = (F.count("*") > F.size("pool")).alias("is_repeated")
    copies_df = materialise_lookup(
        grouped_mix.agg(F.sum("copies").alias("copies"), is_duplicate).filter(
            "copies > 0"
        )
    )
    keyed_df = docs.select(
        "doc_id", text_hash(), _pool_key(sources), F.struct("*").alias("row")
    )
    sampled_df = null_safe_join(
        keyed_df, copies_df.filter(~F.col("is_repeated")), join_keys
    ).select("copies", "row")
    if not (duplicates_df := copies_df.filter("is_repeated")).isEmpty():
        grouped_duplicates = null_safe_join(keyed_df, duplicates_df, join_keys).groupBy(
            *join_keys, "copies"
        )
        sampled_df = sampled_df.union(
            grouped_duplicates.agg(F.min_by("row", F.to_json("row"))).drop(*join_keys)
        )
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _pool_key(sources: Column | None) -> Column:
    source_array = (F.array("source") if sources is None else sources).cast(
        "array<string>"
    )
    distinct_sources = F.when(
        F.size(source_array) > 0, F.sort_array(F.array_distinct(source_array))
    )
    return distinct_sources.otherwise(F.array(F.lit(None).cast("string"))).alias("pool")


def _collect_pools(sized_df: DataFrame) -> list[Pool]:
    pool_rows = (
        sized_df.groupBy("pool").agg(F.sum("size")).orderBy("pool").take(MAX_POOLS + 1)
    )
    if len(pool_rows) > MAX_POOLS:
        raise ValueError(
            f"documents belong to more than {MAX_POOLS} different sets of sources"
        )
    return [Pool(tuple(sources), size) for sources, size in pool_rows]


def _allocate_pool_ranges(
    pools: list[Pool], weights: Weights, share: float, max_repeats: int
) -> list[dict]:
    """Allocate consecutive offset ranges in each pool to its sources. Ranges may wrap around."""
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    source_sizes = Counter()
    for pool in pools:
        source_sizes.update(dict.fromkeys(pool.sources, pool.size))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = capped_targets(
        source_sizes, weights, share * sum(p.size for p in pools), max_repeats
    )
    quotas = {source: round(target) for source, target in targets.items()}
    return [
        {
            "pool": pool.sources,
            "pool_size": pool.size,
            "source": source,
            "source_size": source_sizes[source],
            "target": targets[source],
            "start": end - amount,
            "end": end,
        }
        for pool, flow in zip(pools, min_cost_max_flow(pools, quotas, max_repeats))
        for (source, amount), end in zip(flow.items(), accumulate(flow.values()))
    ]


def _copies_before_offset(offset_column: str) -> Column:
    """Count how often a document's midpoint occurs before an offset as its pool wraps around."""
    return F.expr(
        f"(`{offset_column}` - position - size div 2 + pool_size - 1) div pool_size"
    )
