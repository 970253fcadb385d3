"""Group similar sets into connected components without enumerating the edges of dense clusters.

A few high-frequency tokens can connect nearly all of the sets that contain them. Whether these
*hot* tokens alone connect two sets depends only on each set's hot tokens and its size. Sets that
match on both form a *cohort*, and those edges are found and counted at the cohort level. Only edges
that also depend on a non-hot token are enumerated individually.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.components import connected_components
from gaugelake.operators.set_similarity import find_similar_sets
from gaugelake.sources.workspace import materialize

# A token is hot if its frequency exceeds both this minimum and this multiple of the average.
_MIN_HOT_TOKEN_FREQUENCY = 256
_HOT_TOKEN_FACTOR = 20


def group_similar_sets(
    sets_df: DataFrame,
    min_similarity: Fraction,
    min_overlap: int,
    hot_token_threshold: float | None = None,
) -> DataFrame:
    """Add each set's ``component`` and ``partners``, the total ``weight`` of its adjacent sets.

    ``sets_df`` and the edge criteria are as in ``find_similar_sets``. A token is hot if it occurs
    in more than ``hot_token_threshold`` sets. The threshold affects performance only.
    """
    set_tokens_df = sets_df.select(
        "id", "size", "weight", F.explode("tokens").alias("token")
    )
    token_counts_df = set_tokens_df.groupBy("token").count()
    avg_frequency, max_frequency = (
        token_counts_df.agg(F.avg("count"), F.max("count")).fillna(0).first()
    )
    hot_token_threshold = hot_token_threshold or max(
        _MIN_HOT_TOKEN_FREQUENCY, _HOT_TOKEN_FACTOR * avg_frequency
    )
    edges_df = _symmetrise_pairs(
        find_similar_sets(
            sets_df, min_similarity, min_overlap, max_holders=hot_token_threshold
        )
    )
    if max_frequency <= hot_token_threshold:
        return _assign_components(
            sets_df, edges_df, _sum_partner_weights(edges_df, sets_df)
        )

    hot_tokens_df = materialize(
        token_counts_df.filter(F.col("count") > hot_token_threshold)
    )
    cohorts_df, members_df = _build_cohorts(
        set_tokens_df.join(hot_tokens_df, "token", "semi"), min_overlap
    )
    cohort_edges_df = _link_cohorts(cohorts_df, min_similarity, min_overlap)
    cohort_partners_df = materialize(
        _sum_partner_weights(cohort_edges_df, cohorts_df).withColumnRenamed(
            "id", "cohort"
        )
    )
    # A cohort with a self-loop counts all its members, so exclude each set's own weight.
    own_weight = F.when(F.col("reaches_itself"), F.col("weight")).otherwise(0)
    member_partners_df = members_df.join(cohort_partners_df, "cohort").withColumn(
        "partners", F.col("partners") - own_weight
    )
    remaining_partners_df = _sum_partner_weights(
        _exclude_linked_cohort_pairs(edges_df, members_df, cohort_edges_df), sets_df
    )
    return _assign_components(
        sets_df,
        edges_df.union(cohort_edges_df).union(
            member_partners_df.select("id", "cohort")
        ),
        remaining_partners_df.unionByName(
            member_partners_df.select(remaining_partners_df.columns)
        ),
    )


def _build_cohorts(
    hot_set_tokens_df: DataFrame, min_overlap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cohorts as sets keyed by minimum member ``id``, and each member's ``cohort``."""
    tokens = F.sort_array(F.collect_list("token")).alias("tokens")
    hot_subsets_df = hot_set_tokens_df.groupBy("id", "size", "weight").agg(tokens)
    hot_subsets_df = materialize(hot_subsets_df.filter(F.size("tokens") >= min_overlap))
    cohort_keys = ["tokens", "size"]
    aggregates = F.min("id").alias("id"), F.sum("weight").alias("weight")
    cohorts_df = materialize(hot_subsets_df.groupBy(cohort_keys).agg(*aggregates))
    members_df = hot_subsets_df.join(
        cohorts_df.select(*cohort_keys, F.col("id").alias("cohort")), cohort_keys
    )
    return cohorts_df, materialize(members_df.select("id", "cohort", "weight"))


def _link_cohorts(
    cohorts_df: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    numerator, denominator = min_similarity.as_integer_ratio()
    overlap = F.size("tokens").cast("long")
    self_linked_df = cohorts_df.filter(
        denominator * overlap >= numerator * (2 * F.col("size") - overlap)
    )
    cross_edges_df = _symmetrise_pairs(
        find_similar_sets(cohorts_df, min_similarity, min_overlap)
    )
    return cross_edges_df.union(self_linked_df.select("id", "id"))


def _exclude_linked_cohort_pairs(
    edges_df: DataFrame, members_df: DataFrame, cohort_edges_df: DataFrame
) -> DataFrame:
    cohort_cols = ["left_cohort", "right_cohort"]
    enriched_df = edges_df
    for id_col, cohort_col in zip(edges_df.columns, cohort_cols):
        enriched_df = enriched_df.join(
            members_df.select("id", "cohort").toDF(id_col, cohort_col), id_col
        )
    return edges_df.join(
        enriched_df.join(cohort_edges_df.toDF(*cohort_cols), cohort_cols, "semi"),
        edges_df.columns,
        "anti",
    )


def _symmetrise_pairs(pairs_df: DataFrame) -> DataFrame:
    edges_df = materialize(pairs_df.select("left", "right"))
    return edges_df.union(edges_df.select("right", "left"))


def _sum_partner_weights(edges_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    weighted_edges_df = edges_df.join(
        sets_df.select(F.col("id").alias("right"), "weight"), "right"
    )
    return weighted_edges_df.groupBy(F.col("left").alias("id")).agg(
        F.sum("weight").alias("partners"),
        F.bool_or(F.col("left") == F.col("right")).alias("reaches_itself"),
    )


def _assign_components(
    sets_df: DataFrame, edges_df: DataFrame, partner_weights_df: DataFrame
) -> DataFrame:
    partner_totals_df = partner_weights_df.groupBy("id").agg(
        F.sum("partners").alias("partners")
    )
    return (
        sets_df.join(
            connected_components(edges_df.filter(F.col("left") > F.col("right"))),
            "id",
            "left",
        )
        .join(partner_totals_df, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .fillna(0, ["partners"])
    )
