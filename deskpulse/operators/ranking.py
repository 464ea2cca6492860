"""Top-k selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before
    the shuffle, so even a very large group shuffles at most ``k`` rows per input task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").where(
        f"{rank_col} <= {k:d}"
    )
    return ranked_df.selectExpr(
        f"* EXCEPT ({rank_col})", f"CAST({rank_col} AS BIGINT) AS {rank_col}"
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordering by ``order_cols`` descending with nulls last."""
    order_by = [f"{column} DESC NULLS LAST" for column in order_cols]
    return top_per_group(df, keys, order_by, 1, "_recency").drop("_recency")
