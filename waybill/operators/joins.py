"""Many-to-one joins that broadcast lookups known to be small, and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.bloom import should_use_bloom_filter, split_by_bloom_filter
from waybill.operators.sizing import HotKeys, find_hot_keys, is_small
from waybill.session import materialize

_SALT = "_salt"


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that is unique on the join key. Supports inner, left, left_semi and left_anti.

    A small lookup is broadcast. Otherwise both sides are shuffled: hot keys are salted, and their lookup rows are
    replicated for each salt value. Pass ``hot`` to skip skew detection when the hot values of the first join key are
    already known.
    """
    join_keys = _as_list(on)
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)
    if hot is None:
        hot = find_hot_keys(rows, join_keys[0])
    if not hot:
        return rows.join(lookup, join_keys, how)

    num_salts = F.coalesce(_SALT, F.lit(1))
    # Hashing the partition id spreads exact duplicates. Unlike a random salt, it is deterministic across task retries.
    salt = F.when(
        num_salts > 1, F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
    ).otherwise(0)
    salted_rows = hot.with_parts(rows, join_keys[0], _SALT).withColumn(_SALT, salt)
    replicated_lookup = hot.with_parts(lookup, join_keys[0], _SALT).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, _SALT], how).drop(_SALT)


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`join_lookup`, but for a low match rate, such as joining a full fact table to one nightly batch.

    If the lookup is too large to broadcast, only rows that pass a Bloom filter of its keys are shuffled. Both sides
    are then read more than once, so avoid inputs that are expensive to recompute, such as another sparse join. Falls
    back to :func:`join_lookup` if the lookup would saturate the filter.
    """
    join_keys = _as_list(on)
    if is_small(lookup) or not should_use_bloom_filter(lookup):
        return join_lookup(rows, lookup, join_keys, how, hot)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, join_keys)
    joined = join_lookup(
        candidates,
        lookup,
        join_keys,
        how,
        find_hot_keys(rows, join_keys[0]) if hot is None else hot,
    )
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def with_match_flag(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    flag_column: str,
    join_fn: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Add ``flag_column``, true if the row's key is in ``lookup``. Intended for foreign keys that nearly always match.

    For a large lookup, only the distinct keys are shuffled. The few missing keys are then joined back with ``join_fn``.
    """
    if is_small(lookup):
        flagged = join_lookup(
            rows, lookup.select(key, F.lit(True).alias(flag_column)), key, "left"
        )
        return flagged.withColumn(flag_column, F.col(flag_column).isNotNull())
    missing_keys = materialize(
        rows.select(key).distinct().join(lookup, key, "left_anti")
    )
    flagged = join_fn(
        rows, missing_keys.withColumn(flag_column, F.lit(False)), key, "left"
    )
    return flagged.withColumn(
        flag_column, F.coalesce(flag_column, F.col(key).isNotNull())
    )


def prefilter_for_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows that cannot match ``other`` before a shuffle join. ``other`` may contain duplicate keys.

    The key range of ``other`` is pushed down to the scan to skip row groups. Its keys are broadcast if it is small;
    otherwise a Bloom filter is used, unless the keys would saturate it.
    """
    if is_small(rows):
        return rows
    min_key = other.agg(F.min(key)).scalar()
    max_key = other.agg(F.max(key)).scalar()
    in_range = rows.filter(F.col(key).between(min_key, max_key))
    if is_small(other):
        return in_range.join(F.broadcast(other.select(key)), key, "left_semi").select(
            *rows.columns
        )
    return (
        split_by_bloom_filter(in_range, other, [key])[0]
        if should_use_bloom_filter(other)
        else in_range
    )
