"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from deskpulse.functions.sql import is_one_of
from deskpulse.operators.skew import fits_broadcast, materialize_and_find_hot_keys

_MAX_INLINED_MEMBERS = 5_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per ``join_key``.

    The lookup table is broadcast if its estimated size fits the threshold. Otherwise hot keys are salted
    and only their lookup rows are replicated. Null keys never match, so they can go to any partition.

    Args:
        df: The large side of the join, which may be skewed on any key.
        lookup_df: The lookup table with the columns to add.
        join_key: The column to join on.
        salt_cols: Columns of ``df`` that distinguish rows with the same key. The salt is their hash,
            so partitioning is deterministic across task retries.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")

    df, hot_keys_df = materialize_and_find_hot_keys(df, join_key)
    if hot_keys_df is None:
        return df.join(lookup_df, join_key, "left")

    salt_counts_df = broadcast(hot_keys_df.selectExpr(join_key, "size(cuts) AS _salts"))
    row_hash = f"hash({', '.join(salt_cols)})"
    salted_df = df.join(salt_counts_df, join_key, "left").selectExpr(
        "* EXCEPT (_salts)",
        f"IF({join_key} IS NULL, {row_hash}, pmod({row_hash}, coalesce(_salts, 1))) AS _salt",
    )
    replicated_df = lookup_df.join(salt_counts_df, join_key, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")


def flag_members(
    df: DataFrame,
    key: str,
    members_df: DataFrame,
    flag_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether ``key`` is in the single-column ``members_df``.

    Small member lists are inlined as literals to avoid a join. Larger ones use a lookup join.
    """
    member_rows = members_df.take(_MAX_INLINED_MEMBERS + 1)
    if len(member_rows) <= _MAX_INLINED_MEMBERS:
        return df.selectExpr(
            "*",
            f"{is_one_of(key, (member for (member,) in member_rows))} IS TRUE AS {flag_col}",
        )
    member_flags_df = (
        members_df.toDF(key).distinct().selectExpr(key, f"true AS {flag_col}")
    )
    return lookup(df, member_flags_df, key, salt_cols).fillna(False, subset=flag_col)
