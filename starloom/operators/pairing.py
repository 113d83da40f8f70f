"""One-to-one matching of two tables on a join key that may have duplicates on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.joins import is_broadcastable, lookup_join
from starloom.operators.numbering import rank_by_sort
from starloom.operators.skew import split_by_skew
from starloom.runtime import materialize


def match_by_rank(
    source_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match the k-th source row of each key to the k-th candidate, ordering both by `id`.

    Both inputs must contain `id` and non-null `keys`. Returns each source row's `id`, its
    `partner_id` (null if unmatched), and the `candidate_count` for its key. Matching by rank
    avoids the quadratic cost of a many-to-many join.
    """
    if is_broadcastable(source_df):
        candidates_df = lookup_join(
            candidates_df, source_df.select(*keys), keys, "semi"
        )
    combined_df = union_all(
        df.selectExpr(*keys, "id", f"{is_candidate} AS offered")
        for df, is_candidate in ((source_df, False), (candidates_df, True))
    )
    non_skewed_df, skewed_df = split_by_skew(combined_df, keys)
    rank_window = Window.partitionBy(*keys, "offered").orderBy("id")
    ranked_dfs = [
        non_skewed_df.withColumn(
            "candidate_count", F.count_if("offered").over(Window.partitionBy(*keys))
        ).withColumn("rank", F.row_number().over(rank_window))
    ]
    if skewed_df is not None:
        counts_df = materialize(
            skewed_df.groupBy(*keys).agg(F.expr("count_if(offered) candidate_count"))
        )
        ranked_dfs.append(
            lookup_join(
                rank_by_sort(skewed_df, [*keys, "offered"], "id", "rank"),
                counts_df,
                keys,
            )
        )
    matched_id = F.max(F.expr("IF(offered, id, NULL)")).over(
        Window.partitionBy(*keys, "rank")
    )
    return union_all(
        df.withColumn("partner_id", matched_id)
        .where("NOT offered")
        .select("id", "partner_id", "candidate_count")
        for df in ranked_dfs
    )
