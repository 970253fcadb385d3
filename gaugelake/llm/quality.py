"""Text quality filters, using only DataFrame operations.

Two base rules reject texts that are too short or too repetitive. Each remaining text is described
by six features and rejected if it is an outlier among texts with the same language and source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.expressions import WORD_PATTERN, evaluate_once, null_to_empty
from gaugelake.llm.outliers import robust_estimates, with_distances
from gaugelake.llm.tables import (
    null_safe_join,
    kept_rows,
    materialise_lookup,
    text_hash,
)
from gaugelake.sources.workspace import materialize

REPEAT_WINDOW = 8

# Minimum standard deviation of each feature in any group. Most texts have no symbols or repeats,
# so without a floor a single occurrence would give an infinite distance.
# In groups where duplicate lines are rare, a text with half its lines duplicated is over eight
# standard deviations away on that feature alone. Heavy word repetition already fails a base rule,
# so the repeated-words floor can be high enough to tolerate a few repeats.
MIN_FEATURE_SPREADS = {
    "word_length": 0.05,
    "symbols": 0.05,
    "capitals": 0.05,
    "non_letters": 0.08,
    "repeated_lines": 0.085,
    "repeated_words": 0.15,
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPERCASE_PATTERN = r"[\p{Lu}\p{Lt}]"
_LOWERCASE_OR_SPACE_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

# Quantizing features to this grid makes their sums exact, so results do not depend on row order.
_GRID = 256


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_distance: float = 8.0,
    min_group: int = 30,
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics`` and ``base_failed, kept, distance, text_hash`` per row.

    Estimates are fitted on all texts that pass the base rules. Within a language, sources with
    fewer than ``min_group`` such texts are pooled into one stratum.

    Null text is treated as empty and fails the length rule. Long texts are not truncated. A null
    language or source is treated as a distinct value. Every row is evaluated regardless of its ID,
    and duplicate rows each count. Other columns are ignored, and empty input produces empty output.
    """
    doc_stats = docs.select(
        "doc_id", text_hash(), "lang", "source", text_statistics(F.col("text"))
    )
    stat_cols = [name for name in doc_stats.columns if name.startswith(("n_", "word_"))]
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    doc_features = materialize(
        doc_stats.withColumns({"base_failed": base_failed, **_features()})
    )

    group_sizes = (
        doc_features.filter(~F.col("base_failed")).groupBy("lang", "source").count()
    )
    large_groups = materialise_lookup(group_sizes.filter(F.col("count") >= min_group))
    stratum_source = F.when(F.col("count").isNotNull(), F.array("source"))
    points = materialize(
        null_safe_join(doc_features, large_groups, ["lang", "source"], "left")
        .withColumn(
            "stratum", F.to_json(F.struct("lang", stratum_source.alias("source")))
        )
        .drop("count")
    )
    estimates = robust_estimates(
        points.filter(~F.col("base_failed")), "stratum", MIN_FEATURE_SPREADS
    )
    scored = with_distances(points, estimates, "stratum", list(MIN_FEATURE_SPREADS))
    is_kept = (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias(
        "kept"
    )
    return scored.select(
        "doc_id", *stat_cols, "base_failed", is_kept, "distance", "text_hash"
    )


def drop_low_quality(docs: DataFrame, **thresholds) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return kept_rows(docs, evaluate_quality(docs, **thresholds))


def text_statistics(text: Column) -> Column:
    """Return an expression that expands into the following count columns.

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: symbol characters
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated 8-gram
    - ``n_lines``: lines that contain a word
    - ``n_capitals``: capital letters
    - ``n_non_letters``: non-letter characters in words
    """
    text = null_to_empty(text)
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, _LOWERCASE_OR_SPACE_PATTERN, "").alias("marks"),
    )

    def compute_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        marks = parsed["marks"]
        uppercase_count = F.regexp_count(marks, F.lit(_UPPERCASE_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(marks, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": uppercase_count,
            "n_non_letters": F.length(marks) - uppercase_count,
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return F.inline(F.transform(F.array(parts), compute_counts))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Hashes rule out most texts; the rest are compared exactly."""
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    count = evaluate_once(
        evaluate_once(
            F.sort_array(F.transform(starts, build_ngram_struct)), find_duplicate_starts
        ),
        count_covered_words,
    )
    all_distinct = F.size(F.array_distinct(hashes)) == num_ngrams
    return F.when(num_ngrams < 2, 0).when(all_distinct, 0).otherwise(count)


def _features() -> dict[str, Column]:
    """Build quantized ratio features with variance-stabilizing log and square-root transforms."""

    def ratio(count_col: str, total_col: str) -> Column:
        return F.col(count_col) / F.greatest(total_col, F.lit(1))

    features = {
        "word_length": F.log(F.greatest(ratio("word_chars", "n_words"), F.lit(1.0))),
        "symbols": F.sqrt(ratio("n_symbols", "n_words")),
        "capitals": F.sqrt(ratio("n_capitals", "word_chars")),
        "non_letters": F.sqrt(ratio("n_non_letters", "word_chars")),
        "repeated_lines": F.sqrt(ratio("n_dup_lines", "n_lines")),
        "repeated_words": F.sqrt(ratio("n_repeat_words", "n_words")),
    }
    return {name: F.rint(value * _GRID) / _GRID for name, value in features.items()}
