"""Joins between a lookup table of unknown size and rows whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.key_filter import bloom_might_contain
from millwright.operators.skew import HotGroups, find_common_groups, find_hot_groups
from millwright.workspace import stage

_ROW_SALT = "_row_salt"
_TABLE_SALT = "_table_salt"

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 16


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
    exploded: bool = False,
    repeated_keys: bool = False,
    narrow: Literal["rows", "table"] | None = None,
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``df`` without sending a hot key to a single task.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise the rows of each hot
    key are salted across several tasks, and the lookup rows for that key are replicated for each salt value.

    Args:
        df: The large side.
        lookup_df: The lookup table. It may be read twice, so stage it if it is expensive to compute.
        on: The join keys, which must have the same names and types on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Whether two null keys match.
        keys_like: A DataFrame with roughly the keys of ``df`` that is cheaper to read. With ``narrow="table"``,
            it must contain all of them.
        exploded: Whether a generator expands either side. Spark's size estimates ignore this, so they are not used.
        repeated_keys: Whether the lookup table can have hot keys too. If so, both sides are salted. Inner joins only.
        narrow: The side with few expected matches: ``rows`` for ``df`` or ``table`` for ``lookup_df``. It is
            pruned before the shuffle with a Bloom filter of the other side's keys.
    """
    if how not in (
        ("inner",) if repeated_keys else ("left", "inner", "left_semi", "left_anti")
    ):
        raise ValueError(f"salting would change the result of a {how!r} join")
    if narrow == "rows" and how not in ("inner", "left_semi"):
        raise ValueError(f"a {how!r} join needs the rows that match nothing")
    join_keys = [on] if isinstance(on, str) else list(on)
    keys_df = df if keys_like is None else keys_like
    if (
        broadcast_df := try_broadcast(lookup_df, trust_estimate=not exploded)
    ) is not None:
        return _salted_join(df, broadcast_df, join_keys, how, null_safe)
    if narrow == "table":
        lookup_df = stage(lookup_df.filter(bloom_might_contain(keys_df, join_keys)))
    elif narrow == "rows":
        df = df.filter(bloom_might_contain(lookup_df, join_keys))
    hot_in_rows = find_hot_groups(keys_df, join_keys)
    hot_in_table = find_hot_groups(lookup_df, join_keys) if repeated_keys else None
    return _salted_join(
        df,
        lookup_df.hint("merge") if exploded else lookup_df,
        join_keys,
        how,
        null_safe,
        hot_in_rows,
        hot_in_table,
    )


def sparse_lookup_join(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> DataFrame:
    """Left join a stored or staged lookup table that matches few rows and, unlike in :func:`skew_join`, no hot keys.

    If the table is too large to broadcast, rows rejected by a Bloom filter of its keys bypass the shuffle.
    ``df`` is then read twice and should be cheap to read.
    """
    if (broadcast_df := try_broadcast(lookup_df)) is not None:
        return df.join(broadcast_df, on, "left")
    is_candidate = bloom_might_contain(lookup_df, on)
    joined_df = df.filter(is_candidate).join(lookup_df, on, "left")
    return joined_df.unionByName(df.filter(~is_candidate), allowMissingColumns=True)


def long_tail_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join like :func:`skew_join`, on a key with a few common values and a long tail, such as free text.

    The tail makes the lookup table too large to broadcast, but most rows need only the common entries. Those are
    broadcast, so only the long-tail rows are shuffled. ``df`` is then read twice and should be cheap to read.
    """
    if (broadcast_df := try_broadcast(lookup_df)) is not None:
        return df.join(broadcast_df, on, "left")
    return large_long_tail_join(df, lookup_df, on, keys_like)


def large_long_tail_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`long_tail_join` with a lookup table that :func:`try_broadcast` has already rejected."""
    keys_df = df if keys_like is None else keys_like
    is_common, common_share = find_common_groups(keys_df, on)
    common_df = (
        try_broadcast(lookup_df.filter(is_common)) if common_share > 0.5 else None
    )
    if common_df is None:
        return _salted_join(
            df,
            lookup_df,
            on,
            "left",
            null_safe=False,
            hot_in_rows=find_hot_groups(keys_df, on),
        )
    return (
        df.filter(is_common)
        .join(common_df, on, "left")
        .union(df.filter(~is_common).join(lookup_df, on, "left"))
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    null_safe: bool,
    hot_in_rows: HotGroups | None = None,
    hot_in_table: HotGroups | None = None,
) -> DataFrame:
    if hot_in_rows:
        df, lookup_df = _add_salt(df, lookup_df, hot_in_rows, _ROW_SALT)
        join_keys = [*join_keys, _ROW_SALT]
    if hot_in_table:
        lookup_df, df = _add_salt(lookup_df, df, hot_in_table, _TABLE_SALT)
        join_keys = [*join_keys, _TABLE_SALT]
    if not null_safe:
        return df.join(lookup_df, join_keys, how).drop(_ROW_SALT, _TABLE_SALT)
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        _ROW_SALT, _TABLE_SALT, *key_aliases.values()
    )


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_groups: HotGroups,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    n_salts = hot_groups.piece_count()
    # Derive the salt from the row's values so that a retried task sends each row to the same partition.
    row_salt = F.pmod(F.hash(*skewed_df.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return skewed_df.withColumn(salt_column, row_salt), replicated_df.withColumn(
        salt_column, all_salts
    )


def try_broadcast(df: DataFrame, trust_estimate: bool = True) -> DataFrame | None:
    """Return ``df`` in a form that Spark will broadcast, or ``None`` if it exceeds the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        trust_estimate
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    ):
        return df
    # An estimate above the threshold may not account for a filter or an aggregation.
    return (
        F.broadcast(df)
        if threshold >= 0 and _measure_size_bytes(df) <= threshold
        else None
    )


def _measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "struct", "map")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
