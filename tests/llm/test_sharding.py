from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugelake.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, has_no_python_udfs

NUM_KEYS = 60_000


def get_shard_assignments(spark, *layouts) -> list[np.ndarray]:
    shards = [
        shard_for_key(F.col("id"), layout).alias(f"in_{n}")
        for n, layout in enumerate(layouts)
    ]
    return [
        column.to_numpy()
        for column in spark.range(NUM_KEYS).select(shards).toArrow().columns
    ]


def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard(spark):
    counts = [1, 2, 4, 5, 11, 12, 13, 24, 25, 26]
    assignments = dict(
        zip(counts, get_shard_assignments(spark, *map(even_layout, counts)))
    )
    for count, shards in assignments.items():
        assert np.bincount(shards) == pytest.approx(
            [NUM_KEYS / count] * count, rel=0.08
        )
        if count - 1 in assignments:
            assert set(shards[shards != assignments[count - 1]]) == {count - 1}


def test_reweighting_moves_keys_only_to_subtrees_with_increased_weight(spark):
    layout = even_layout(36)
    before, after = get_shard_assignments(
        spark, layout, [replace(layout[0], weight=5), *layout[1:]]
    )
    assert np.bincount(after) == pytest.approx(
        [NUM_KEYS * w / 40 for w in [5] + [1] * 35], rel=0.1
    )
    assert set(after[before // 12 != after // 12] // 12) == {0}
    same_region = before // 12 == after // 12
    assert set(after[same_region & (before // 4 != after // 4)] // 4) == {0}
    assert set(after[(before // 4 == after // 4) & (before != after)]) == {0}


def test_out_of_service_shard_keys_are_redistributed_to_all_other_shards(spark):
    layout = even_layout(24)
    before, after = get_shard_assignments(
        spark, layout, [replace(s, in_service=s.number != 5) for s in layout]
    )
    assert set(before[before != after]) == {5} and set(after[before == 5]) == set(
        range(24)
    ) - {5}


def test_slots_are_contiguous_with_hot_key_and_edge_case_rows(
    spark, as_if_large, tmp_path
):
    rows = [(n, "text") for n in range(400)] + [(7, "hot")] * 300 + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    sharded_df = assign_shards(docs.withColumn("SLOT", F.lit("old")), even_layout(5))
    assert sharded_df.columns == [
        *docs.columns,
        "shard",
        "slot",
    ] and has_no_python_udfs(sharded_df)
    assert to_multiset(sharded_df, "doc_id", "text") == Counter(rows)
    assert len(to_multiset(sharded_df, "doc_id", "shard")) == len(
        {doc_id for doc_id, _ in rows}
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(5):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", 0.0)], [Shard(0, "a", "b")] * 2]
)
def test_invalid_layout_raises_value_error(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), even_layout(3)).count() == 0
