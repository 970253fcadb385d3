"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return the documents schema.
The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in other
columns are treated as ordinary values, extra columns are dropped, and empty input produces empty
output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugelake.llm.exact_dedup import drop_exact_duplicates
from gaugelake.llm.jobs import weights_in_turn
from gaugelake.llm.mixing import build_mixed_corpus
from gaugelake.llm.near_dedup import drop_near_duplicates
from gaugelake.llm.packing import pack_documents
from gaugelake.llm.quality import drop_low_quality
from gaugelake.llm.tables import DOCUMENTS_SCHEMA, read_documents
from gaugelake.session import build_session
from gaugelake.sources.workspace import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs.select(DOCUMENTS_SCHEMA.names))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs.select(DOCUMENTS_SCHEMA.names), keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (similarity >= 0.75)."""
    return drop_near_duplicates(docs.select(DOCUMENTS_SCHEMA.names))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as repeated rows."""
    return build_mixed_corpus(docs.select(DOCUMENTS_SCHEMA.names), weights_in_turn)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the table of packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_dir).write.parquet(arguments.output)
