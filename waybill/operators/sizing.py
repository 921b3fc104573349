"""Size estimation and skew detection, used by other operators to choose between a direct and a skew-aware plan.

The choice of plan never affects results. Two session settings control the thresholds:

``spark.waybill.smallInputBytes``
    Data read from files of at most this total size may be broadcast, and any of its groups fits in a single task.
``spark.waybill.hotKeyRows``
    A key with roughly this many rows or more is considered hot and is distributed across multiple tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from waybill.session import materialize

SMALL_INPUT_SETTING = "spark.waybill.smallInputBytes"
HOT_KEY_SETTING = "spark.waybill.hotKeyRows"
_DEFAULT_LIMITS = {SMALL_INPUT_SETTING: 10 * 1024**2, HOT_KEY_SETTING: 250_000}

# The sampling rate is chosen to yield this many rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Number of salt buckets for a key at the hot key threshold. Larger keys get more.
_SALT_BUCKETS_PER_HOT_KEY = 4
# Hot keys are hashed into this many slots, which bounds the lookup table size regardless of how many there are.
_NUM_HASH_SLOTS = 1 << 22


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, as a ``slot, parts`` lookup table. Falsy if there are none.

    A non-skewed key that hashes to the same slot as a hot key is also split, which is harmless.
    """

    slots: DataFrame | None = None
    key_type: DataType | None = None

    def __bool__(self) -> bool:
        return self.slots is not None

    def with_parts(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the number of salt buckets for each row's key, or null if the key is not hot."""
        join_condition = _hash_slot(F.col(key).try_cast(self.key_type)) == F.col(
            "_slot"
        )
        return df.join(
            F.broadcast(self.slots.toDF("_slot", output_col)), join_condition, "left"
        ).drop("_slot")


# Pass this to skip hot key detection when the data is already aggregated by its key.
NO_HOT_KEYS = HotKeys()


def _hash_slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_HASH_SLOTS))


def _limit(spark: SparkSession, setting: str) -> int:
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` without running a job. Inputs of unknown size count as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).computeStats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the inputs of ``df`` are small. This also bounds ``df`` unless its plan multiplies rows."""
    return estimate_input_bytes(df) <= _limit(df.sparkSession, SMALL_INPUT_SETTING)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse if its inputs are large. Small inputs are cheap enough to recompute."""
    return df if is_small(df) else materialize(df)


def is_sampled(spark: SparkSession) -> Column:
    """Return a predicate that selects the random sample used to estimate row counts per key."""
    return F.rand(seed=1) < _SAMPLED_ROWS_PER_HOT_KEY / _limit(spark, HOT_KEY_SETTING)


def hot_key_ratio(spark: SparkSession, sample_count: Column) -> Column:
    """Estimate a key's size from its sampled row count, as a multiple of the hot key threshold."""
    return sample_count / min(_SAMPLED_ROWS_PER_HOT_KEY, _limit(spark, HOT_KEY_SETTING))


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Sample ``df`` to find all values of ``key``, including null, with too many rows for a single task."""
    if is_small(df):
        return NO_HOT_KEYS
    spark = df.sparkSession
    key_sizes_df = (
        df.select(key)
        .filter(is_sampled(spark))
        .groupBy(key)
        .agg(hot_key_ratio(spark, F.count("*")).alias("heat"))
    )
    num_salt_buckets = (
        F.least(
            F.ceil(F.max("heat") * _SALT_BUCKETS_PER_HOT_KEY),
            F.lit(get_shuffle_partitions(spark)),
        )
        .cast("int")
        .alias("parts")
    )
    slots_df = materialize(
        key_sizes_df.filter(F.col("heat") >= 1)
        .groupBy(_hash_slot(F.col(key)).alias("slot"))
        .agg(num_salt_buckets)
    )
    return (
        NO_HOT_KEYS
        if slots_df.isEmpty()
        else HotKeys(slots_df, df.schema[key].dataType)
    )
