"""Predefined jobs over the ``documents`` and ``pages`` tables in a data directory."""

from collections.abc import Sequence
from importlib.resources import files
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import sharding, warc
from gaugelake.llm.archive import Archive
from gaugelake.llm.exact_dedup import find_exact_duplicates
from gaugelake.llm.expressions import to_utf8_bytes
from gaugelake.llm.extraction import extract_text
from gaugelake.llm.language_model import attention_scores
from gaugelake.llm.mixing import mix_sources
from gaugelake.llm.near_dedup import jaccard_join
from gaugelake.llm.packing import pack_documents
from gaugelake.llm.quality import evaluate_quality
from gaugelake.llm.quotas import Source
from gaugelake.llm.repeats import remove_repeats
from gaugelake.llm.tables import (
    IDENTITY_COLUMNS,
    null_safe_join,
    materialise_lookup,
    read_documents,
    read_pages,
)
from gaugelake.llm.unigram import unigram_scores
from gaugelake.sources.workspace import new_scratch_path

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)

_ID_BYTES = 8
_SQL_DIR = files(__package__) / "sql"


def load_sql(query_name: str) -> str:
    """Load the DuckDB SQL for a result expressible in SQL, by file name without the extension."""
    return (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")


def weights_in_turn(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a unigram model and a self-attention model.

    Both models train on six sevenths of the documents, including all those with a null id.
    """
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(
        2
    )
    attention_df = attention_scores(docs, ~held_out).dropDuplicates(
        list(IDENTITY_COLUMNS)
    )
    scores_df = null_safe_join(
        unigram_scores(docs, ~held_out),
        materialise_lookup(attention_df),
        IDENTITY_COLUMNS,
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "n_subwords",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with at most three copies."""
    return mix_sources(read_documents(spark, data_dir), weights_in_turn).drop(
        "text_hash", "pool"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte passages and report what was removed and kept per document."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at a shingle Jaccard threshold of 0.75."""
    return jaccard_join(read_documents(spark, data_dir)).documents.drop("text_hash")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(read_documents(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after growing to 25."""
    sized_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned_df = sharding.assign_shards(sized_df, sharding.even_layout(SHARDS))
    grown_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.even_layout(SHARDS + 1)
    )
    return assigned_df.withColumn("grown_shard", grown_shard)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a WARC record for each page, then read the records back and return their metadata."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.write(warc.build_page_records(read_pages(spark, data_dir)))
    return archive.captures().select(
        warc.field("Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    texts_df = extract_text(read_pages(spark, data_dir))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the largest id in each as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest").drop(
        "text_hash"
    )


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether they are typical of its language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )
