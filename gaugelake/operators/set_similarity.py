"""An exact set similarity join that avoids generating every pair of sets that share a token.

Based on prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With tokens sorted by ascending global frequency, two sets with enough
overlap must share a prefix token, so the most frequent tokens are never probed. If a prefix token
is itself frequent, a second token is added to the join key. Long sets share some tokens with almost
every other set, so they use pairwise block comparison instead.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import floor_div
from gaugelake.operators.columns import with_computed_columns
from gaugelake.operators.joins import skew_join
from gaugelake.operators.set_blocks import find_similar_long_sets
from gaugelake.sources.workspace import materialize

# Neither value affects the result. A token above the frequency threshold is paired with a second
# token in the join key. Sets larger than LONG_SET_SIZE would produce too many such pairs.
FREQUENT_TOKEN_THRESHOLD = 64
LONG_SET_SIZE = 96

_SIGNATURE_KEY = ["token", "second_token"]


def find_similar_sets(
    sets_df: DataFrame,
    min_similarity: Fraction,
    min_overlap: int,
    max_holders: float = math.inf,
    busy_holders: int = FREQUENT_TOKEN_THRESHOLD,
    long_size: int = LONG_SET_SIZE,
) -> DataFrame:
    """Find all set pairs with at least ``min_overlap`` shared tokens and Jaccard ``min_similarity``.

    ``sets_df`` is a materialized DataFrame of ``id``, ``size`` and ``tokens``, an array of distinct
    integers. If ``size`` exceeds the array length, the omitted tokens are unique to that set. Each
    pair is returned once, as ``left`` and ``right``, with its intersection size ``shared`` and
    union size ``either``.

    The caller must handle pairs whose shared tokens all occur in more than ``max_holders`` sets.
    """
    if min_overlap < 2 or not 0 < min_similarity <= 1:
        raise ValueError("min_shared must be at least 2 and min_similarity in (0, 1]")
    numerator, denominator = min_similarity.as_integer_ratio()

    def compute_required_overlap(size: Column, ratio: Fraction) -> Column:
        return F.greatest(
            -floor_div(-size * ratio.numerator, ratio.denominator), F.lit(min_overlap)
        )

    eligible_df = sets_df.filter(F.size("tokens") >= min_overlap)
    sorted_sets_df = materialize(
        _sort_tokens_by_frequency(eligible_df, busy_holders, max_holders)
    )
    # The larger set of a pair is the probe. The smaller must share a higher fraction of its tokens.
    size = F.col("size")
    short_sets_df = sorted_sets_df.filter(size <= long_size)
    probe_df = _build_signatures(
        short_sets_df, compute_required_overlap(size, min_similarity)
    )
    index_df = _build_signatures(
        short_sets_df,
        compute_required_overlap(
            size, Fraction(2 * numerator, numerator + denominator)
        ),
    )
    joined_df = skew_join(
        probe_df.toDF("left", "left_size", "left_room", *_SIGNATURE_KEY),
        index_df.toDF("right", "right_size", "right_room", *_SIGNATURE_KEY),
        _SIGNATURE_KEY,
        "right",
    )
    total_size = F.col("left_size") + F.col("right_size")
    required_overlap = compute_required_overlap(
        total_size, Fraction(numerator, numerator + denominator)
    )
    left_is_larger = (F.col("left_size") > F.col("right_size")) | (
        (F.col("left_size") == F.col("right_size")) & (F.col("left") > F.col("right"))
    )
    pruned_df = joined_df.filter(
        left_is_larger & (F.least("left_room", "right_room") >= required_overlap)
    )
    candidates_df = pruned_df.select(
        "left", "right", "left_size", "right_size"
    ).distinct()

    for side in ("left", "right"):
        tokens_df = short_sets_df.select("id", "tokens").toDF(side, f"{side}_tokens")
        candidates_df = candidates_df.join(tokens_df, side)
    overlap = F.size(F.array_intersect("left_tokens", "right_tokens")).cast("long")
    verified_df = with_computed_columns(candidates_df, shared=overlap).filter(
        F.col("shared") >= required_overlap
    )
    pairs_df = verified_df.select(
        "left", "right", "shared", (total_size - F.col("shared")).alias("either")
    )
    if sorted_sets_df.filter(size > long_size).isEmpty():
        return pairs_df
    return pairs_df.union(
        find_similar_long_sets(sorted_sets_df, min_similarity, min_overlap, long_size)
    )


def _sort_tokens_by_frequency(
    sets_df: DataFrame, busy_holders: int, max_holders: float
) -> DataFrame:
    """Sort each set's ``tokens`` by ascending frequency, dropping those unique to one set.

    ``quiet`` and ``searched`` count the tokens with a frequency of at most ``busy_holders`` and
    ``max_holders`` respectively.
    """
    set_tokens_df = sets_df.select(
        "id", F.col("size").cast("long"), F.explode("tokens").alias("token")
    )
    token_counts_df = set_tokens_df.groupBy("token").agg(F.count("*").alias("holders"))
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "token")))
    return (
        set_tokens_df.join(
            materialize(token_counts_df.filter(F.col("holders") > 1)), "token"
        )
        .groupBy("id", "size")
        .agg(
            tokens_by_frequency["token"].alias("tokens"),
            F.count_if(F.col("holders") <= busy_holders).alias("quiet"),
            F.count_if(F.col("holders") <= max_holders).alias("searched"),
        )
    )


def _build_signatures(sorted_sets_df: DataFrame, required_overlap: Column) -> DataFrame:
    """Build each set's join keys from its prefix: the tokens that could be the first shared one.

    Each row includes an upper bound on the overlap (``room``) if that token is the first shared.
    """
    prefix_length = (F.size("tokens") - required_overlap + 1).cast("int")
    prefix_tokens_df = (
        sorted_sets_df.withColumn("prefix", prefix_length)
        .filter(F.col("prefix") > 0)
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, F.col("prefix"))).alias("place", "token"),
        )
        .filter(F.col("place") < F.col("searched"))
    )
    position, token = F.col("place"), F.col("token")
    is_infrequent = position < F.col("quiet")
    later_tokens = F.explode(
        F.slice("tokens", position + 2, F.col("prefix") - position)
    )

    def select_signatures(df: DataFrame, second_token: Column) -> DataFrame:
        return df.select("id", "size", F.size("tokens") - position, token, second_token)

    return select_signatures(prefix_tokens_df.filter(is_infrequent), token).union(
        select_signatures(prefix_tokens_df.filter(~is_infrequent), later_tokens)
    )
