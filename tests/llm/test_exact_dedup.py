import hashlib
from collections import Counter, defaultdict

import pytest

from gaugelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    ascii_lower,
    generate_text,
)

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def reference_exact_dedup(rows, select_id) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = select_id((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            expected[
                doc_id, keep_id, len(ids), index == ids.index(keep_id), digest
            ] += 1
    return expected


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions(spark, as_if_large, keep, choose):
    prefix = generate_text(0, 40)
    rows = [(n, prefix + (" Hot" if n % 2 else " hOT")) for n in range(300)]
    rows += [(300 + n, f"{prefix} {n % 150}") for n in range(200)]
    rows += [(7000, "one row, many times")] * 200 + EDGE_CASE_ROWS
    result_df = find_exact_duplicates(documents(spark, rows), keep)
    assert to_multiset(result_df, *COLUMNS) == reference_exact_dedup(rows, choose)


def test_case_folding_is_ascii_only_and_optional(spark):
    docs_df = documents(spark, enumerate(["Été", "été", "ÉTé", "Été "]))
    assert to_multiset(find_exact_duplicates(docs_df), "keep_id") == {
        (0,): 2,
        (1,): 1,
        (3,): 1,
    }
    assert to_multiset(find_exact_duplicates(docs_df, fold_case=False), "kept") == {
        (True,): 4
    }


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts = sorted(
        ascii_lower(text) for (text,) in deduplicated_df.select("text").collect()
    )
    assert texts == sorted({ascii_lower(text) for _, text in EDGE_CASE_ROWS})


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
