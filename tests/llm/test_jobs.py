"""Tests for the built-in jobs and the corpus pipeline, using the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from gaugelake.llm import jobs
from gaugelake.llm.tables import DOCUMENTS_SCHEMA
from gaugelake.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_random_words,
    ascii_lower,
    generate_text,
)
from tests.llm.test_near_dedup import reference_near_dedup
from tests.llm.test_repeats import reference_repeat_removal


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(sample) -> pd.DataFrame:
    return pd.read_parquet(f"{sample}/documents.parquet")


def assert_matches(
    actual: pd.DataFrame, query_name: str, **views: pd.DataFrame
) -> None:
    with duckdb.connect() as conn:
        for name, view_df in views.items():
            conn.register(name, view_df)
        expected = (
            conn.sql(jobs.load_sql(query_name))
            .df()
            .sort_values("doc_id", ignore_index=True)
        )
    actual = actual[expected.columns].sort_values("doc_id", ignore_index=True)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)


def test_exact_duplicate_report_matches_sql(spark, sample, docs):
    assert_matches(
        jobs.exact_copies(spark, sample).toPandas(), "exact_copies", documents=docs
    )


def test_quality_report_matches_sql_and_labels(spark, sample, docs):
    actual = jobs.document_quality_report(spark, sample).toPandas()
    assert_matches(actual, "text_statistics", documents=docs)
    labeled = actual[~actual.base_failed].merge(
        pd.read_parquet(f"{sample}/labels.parquet")
    )
    assert (labeled.kept == labeled.quality).mean() > 0.98


def test_scores_match_sql_and_held_out_perplexity_is_low(spark, sample, docs):
    actual = jobs.language_model_scores(spark, sample).toPandas()
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2)
    assert_matches(
        actual, "word_frequency_scores", scored_documents=docs.assign(held_out=held_out)
    )
    held_out_scores = actual[actual.held_out]
    assert 10 ** (-held_out_scores.score.sum() / held_out_scores.n_subwords.sum()) < 200


def test_near_duplicate_report_matches_reference(spark, sample, docs):
    actual = to_multiset(
        jobs.near_duplicate_report(spark, sample),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == reference_near_dedup(list(zip(docs.doc_id, docs.text)))


def test_repeated_passage_report_matches_reference(spark, sample, docs):
    expected = reference_repeat_removal(list(zip(docs.doc_id, docs.text)), 400)
    actual = to_multiset(
        jobs.repeated_passage_report(spark, sample),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
    )
    assert actual == Counter(
        (doc_id, size, size - len(kept), len(spans))
        for doc_id, size, spans, kept in expected
    )


def test_extract_page_texts_returns_article_text_blocks(spark, sample):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = pd.read_parquet(f"{sample}/pages.parquet")
    expected = Counter(zip(pages.page_id, pages.html.map(extract_article_text)))
    assert (
        to_multiset(jobs.extract_page_texts(spark, sample), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize(
    "job", [jobs.source_mix, jobs.shard_assignment, jobs.packed_sequences]
)
def test_job_output_includes_every_document(spark, sample, docs, job):
    assert set(job(spark, sample).toPandas().doc_id) == set(docs.doc_id)


def test_every_page_is_archived_without_truncation(spark, sample):
    pages = pd.read_parquet(f"{sample}/pages.parquet")
    expected = Counter(zip(pages.page_id, pages.html.str.encode("utf-8").str.len()))
    assert (
        to_multiset(jobs.archive_pages(spark, sample), "page_id", "payload_bytes")
        == expected
    )


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    rows = [(n, generate_text(n, 100), "en", "a" if n < 20 else "b") for n in range(60)]
    rows += [
        (60, "junk " * 99),
        (61, ascii_lower(generate_text(0, 100))),
        (62, generate_text(1, 100)),
    ]
    rows += [
        (63, replace_random_words(generate_text(2, 100), 0, 1)),
        *(row for row in EDGE_CASE_ROWS if row[0] != 906),
    ]
    df, ids_by_stage = documents(spark, rows), []
    df.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, str(tmp_path)))
        assert name == "packing" or df.schema == DOCUMENTS_SCHEMA
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in df.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, packed = ids_by_stage
    assert filtered == Counter(
        [*range(60), 61, 62, 63, 907, 907, 907, None, None, -(2**63)]
    )
    assert filtered - exact_deduped == Counter([0, 1, 907, None])
    assert exact_deduped - near_deduped == Counter([63])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 3
    assert packed == mixed
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(df)


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
