"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions.measures import all_not_null
from airwarden.session import get_parallelism, get_tuning_setting

_MAX_BROADCAST_ROWS = 2_000_000
_MAX_BROADCAST_BYTES = 64 << 20
_FIELD_BYTES = 8
_HOT_KEY_FRACTION = 0.0001
_HOT_KEY_SAMPLE_ROWS = 1_000_000
_RULES_PER_BUCKET = 200
# Hash partitioning only balances the load when each task gets several keys.
KEYS_PER_TASK = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of each row in a broadcast, in bytes."""
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(
        lengths,
        F.lit(_FIELD_BYTES * (1 + sum(dtype.count(",") + 1 for _, dtype in df.dtypes))),
    )


def fits_broadcast(spark: SparkSession, row_count: int, size_bytes: int) -> bool:
    within_row_limit = row_count <= get_tuning_setting(
        spark, "broadcastRows", _MAX_BROADCAST_ROWS
    )
    return within_row_limit and size_bytes <= get_tuning_setting(
        spark, "broadcastBytes", _MAX_BROADCAST_BYTES
    )


def can_broadcast(lookup: DataFrame) -> bool:
    """Measure the lookup table and return whether it fits the broadcast row and byte limits."""
    return fits_broadcast(lookup.sparkSession, *_measure_size(lookup))


def _measure_size(df: DataFrame) -> tuple[int, int]:
    row_count, size_bytes = df.agg(F.count("*"), F.sum(estimate_row_bytes(df))).first()
    return row_count, size_bytes or 0


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    return F.broadcast(lookup) if can_broadcast(lookup) else lookup


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the key values that each account for more than 0.01% of sampled rows, so about 10,000 at most."""
    keys = df.select(key).where(all_not_null(key))
    row_count = max(keys.count(), 1)
    sample_size = min(row_count, _HOT_KEY_SAMPLE_ROWS)
    counts = keys.sample(sample_size / row_count, seed=0).groupBy(key).count()
    return [
        row[key]
        for row in counts.where(
            F.col("count") > sample_size * _HOT_KEY_FRACTION
        ).collect()
    ]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a large DataFrame to a narrow lookup table that grows with the estate.

    The lookup is broadcast if its measured size allows; otherwise the join shuffles. If the first join key may be
    skewed, pass as ``skew_of`` a table that is cheap to scan and has the same hot keys. The lookup rows for those keys
    are then broadcast, if small enough, to avoid skewed shuffle partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    if skew_of is None:
        return df.join(lookup, keys, how)
    is_hot_key = F.col(keys[0]).isNull() | F.col(keys[0]).isin(
        find_hot_keys(skew_of, keys[0])
    )
    hot_lookup = lookup.where(is_hot_key)
    hot_joined = df.where(is_hot_key).join(broadcast_if_small(hot_lookup), keys, how)
    return hot_joined.unionByName(
        df.where(~is_hot_key).join(lookup.where(~is_hot_key), keys, how)
    )


def _get_rules_per_bucket(rules: DataFrame) -> int:
    return get_tuning_setting(rules.sparkSession, "rulesPerPage", _RULES_PER_BUCKET)


def cross_join_rules(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Cross join windows and rules, for reports that output the Cartesian product. The windows must be distinct.

    Rules that fit the broadcast limits use a broadcast nested loop join, with parallelism scaled to the rule count.
    Otherwise the product is partitioned into a grid, where each cell pairs a bucket of windows with a bucket of rules.
    """
    spark, (row_count, size_bytes) = rules.sparkSession, _measure_size(rules)
    num_tasks = get_parallelism(spark)
    if fits_broadcast(spark, row_count, size_bytes):
        num_buckets = math.ceil(row_count / _get_rules_per_bucket(rules))
        return (
            windows.repartition(min(num_buckets, num_tasks))
            if num_buckets > 1
            else windows
        ).crossJoin(F.broadcast(rules))
    grid_size = math.ceil(math.sqrt(KEYS_PER_TASK * num_tasks))
    grid_keys = ["_window_stripe", "_rule_stripe"]

    def partition_grid(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        bucketed = df.withColumn(
            hash_col, F.pmod(F.xxhash64(*df.columns), F.lit(grid_size)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
        ).repartition(num_tasks, *grid_keys)

    return (
        partition_grid(windows, *grid_keys)
        .join(partition_grid(rules, *reversed(grid_keys)), grid_keys)
        .drop(*grid_keys)
    )


def join_rules(windows: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Join each window to every rule with the same key, for reports that must evaluate them all.

    Keys with many rules are salted, so that their rules are spread across multiple tasks.
    """
    bucket_count = F.ceil(F.count("*") / _get_rules_per_bucket(rules))
    hot_keys = rules.groupBy(key).agg(bucket_count.alias("_pages")).where("_pages > 1")
    if hot_keys.isEmpty():
        return windows.join(rules, key)
    salt_count = F.coalesce("_pages", F.lit(1))
    salt = F.pmod(F.xxhash64(*rules.columns), salt_count)
    salted_rules = join_lookup(rules, hot_keys, key, "left", skew_of=rules).withColumn(
        "_page", salt
    )
    replicated = windows.join(hot_keys, key, "left").withColumn(
        "_page", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        replicated.drop("_pages")
        .join(salted_rules.drop("_pages"), [key, "_page"])
        .drop("_page")
    )
