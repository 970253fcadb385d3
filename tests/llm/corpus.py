"""Helpers for building small test corpora. All texts and pages are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.tables import DOCUMENTS_SCHEMA
from tests.support import create_df

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "content count row kept size text_hash pool node leader label run cut first last payload "
    "header digest page host wrapper ids length copies turn _range _place distance n_words "
    "is_training"
).split()

Row = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words with little repetition."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 11]).capitalize() for i in range(0, num_words, 11)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "oNE"),
    (905, "É ß İ 日本語 🙂 no break em \x00 \x1f <|endoftext|> it's!  ! \n\n end "),
    (906, generate_text(906, 30_000)),
    (907, generate_text(907, 90)),
    (907, generate_text(907, 90)),
    (907, generate_text(908, 90)),
    (None, generate_text(909, 90)),
    (None, generate_text(910, 90)),
    (None, None),
    (-(2**63), generate_text(910, 90)),
    (2**63 - 1, "x" * 5_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``doc_id, text[, lang, source]`` rows, adding conflicting columns."""
    padded_rows = [(*row, None, None, None)[: len(DOCUMENTS_SCHEMA)] for row in rows]
    return with_conflicting_columns(
        create_df(spark, padded_rows, DOCUMENTS_SCHEMA)
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|InArrow", plan)
