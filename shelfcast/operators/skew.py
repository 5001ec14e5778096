"""Skewed joins, where a few keys account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here
one side is usually an aggregate, so skewed keys are detected first and then salted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.columns import require_schema
from shelfcast.functions.numbers import all_of, or_zero
from shelfcast.operators.keyed import union_by_name
from shelfcast.session import get_shuffle_partitions, create_small_dataframe

# A key is skewed if its row count exceeds both this session setting and half an average partition.
SKEW_THRESHOLD_SETTING = "spark.shelfcast.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD = 100_000

# Salt buckets are hashed to tasks, so several small ones per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 16

# Caps the size of the broadcast table. Any key beyond the cap has under 1/10,000 of the rows and
# is not salted.
MAX_SKEWED_KEYS = 10_000

_KEY_HASH = "_key_hash"
_SHARDS = "_shards"
_SALT = "_salt"


def _get_skew_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


@dataclass(frozen=True)
class SkewedKeys:
    """Keys that are too large for one task, stored as a map of key hash to salt bucket count.

    Hashes have a fixed size and also represent null keys. A hash collision only causes a
    non-skewed key to be treated as skewed.
    """

    keys: Sequence[str]
    shards: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], fan_out: int = 1) -> SkewedKeys:
        """Detect skewed keys by counting rows per key, reading only the key columns.

        ``fan_out`` is the number of rows that each input row produces downstream.
        """
        spark = df.sparkSession
        threshold = _get_skew_threshold(spark) / fan_out
        counts = df.groupBy(xxhash64(*keys)).count().filter(col("count") > threshold)
        top_keys = counts.orderBy(desc("count")).take(MAX_SKEWED_KEYS)
        if not top_keys:
            return cls(keys)
        rows_per_task = df.count() / get_shuffle_partitions(spark)
        tasks_per_key = {
            key_hash: row_count / rows_per_task for key_hash, row_count in top_keys
        }
        return cls(
            keys,
            {
                key: int(n * _SALT_BUCKETS_PER_TASK)
                for key, n in tasks_per_key.items()
                if n > 0.5
            },
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    @property
    def is_heavy(self) -> Column:
        """True for rows with a skewed key, and false for all others."""
        return xxhash64(*self.keys).isin(list(self.shards))

    def scatter(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Salt each row by hashing ``spread_by``, so salts are deterministic on task retries."""
        salt = pmod(F.hash(spread_by), col(_SHARDS))
        return self._with_shards(df).withColumn(_SALT, salt).drop(_SHARDS)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(sequence(lit(0), col(_SHARDS) - 1))
        return self._with_shards(df).withColumn(_SALT, salts).drop(_SHARDS)

    def _with_shards(self, df: DataFrame) -> DataFrame:
        schema = f"{_KEY_HASH} bigint, {_SHARDS} int"
        bucket_counts = create_small_dataframe(
            df.sparkSession, self.shards.items(), schema
        )
        hashed = df.withColumn(_KEY_HASH, xxhash64(*self.keys))
        joined = hashed.join(broadcast(bucket_counts), _KEY_HASH, "left")
        return joined.fillna(1, [_SHARDS]).drop(_KEY_HASH)


def detect_join_skew(
    tables: Sequence[DataFrame], keys: Sequence[str], fan_out: int = 1
) -> list[tuple[SkewedKeys, SkewedKeys]]:
    """Detect skew in successive left joins onto the first table, counting all tables together.

    Skew is measured on join output, which can be large even if a key has few rows in every table.
    For each join, return the keys to salt on the left and on the right. Each key is assigned to
    the side where it has more rows.
    """
    spark = tables[0].sparkSession
    key_hash = xxhash64(*keys).alias(_KEY_HASH)
    tagged = union_by_name(
        df.select(key_hash, lit(i).alias("table")) for i, df in enumerate(tables)
    )
    row_counts = [
        count_if(col("table") == i).cast("double") for i in range(len(tables))
    ]
    factors = [row_counts[0], *(greatest(count, lit(1.0)) for count in row_counts[1:])]
    key_counts = tagged.groupBy(_KEY_HASH).agg(
        math.prod(factors).alias("pairings"), array(*factors)
    )
    candidates = key_counts.filter(
        col("pairings") > _get_skew_threshold(spark) / fan_out
    )
    top_keys = candidates.orderBy(desc("pairings")).take(MAX_SKEWED_KEYS)
    rows_per_task = top_keys and key_counts.agg(F.sum("pairings")).first()[
        0
    ] / get_shuffle_partitions(spark)

    skew_by_join = [({}, {}) for _ in tables[1:]]
    for key, output_count, input_counts in top_keys:
        if output_count > rows_per_task / 2:
            for table_index, (left, right) in enumerate(skew_by_join, start=1):
                larger_side = (
                    right
                    if input_counts[table_index] > math.prod(input_counts[:table_index])
                    else left
                )
                larger_side[key] = int(
                    output_count / rows_per_task * _SALT_BUCKETS_PER_TASK
                )
    return [
        (SkewedKeys(keys, left), SkewedKeys(keys, right))
        for left, right in skew_by_join
    ]


def salted_join(
    df: DataFrame, lookup: DataFrame, on: SkewedKeys, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting the skewed keys of ``df`` to distribute them across tasks.

    ``spread_by`` is a column of ``df`` that varies within a key. ``how`` is left or inner. The
    result is the same as an unsalted join on ``on.keys``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    join_keys = list(on.keys)
    require_schema(lookup, df.select(*join_keys).schema, "the lookup table")
    if not on:
        return df.join(lookup, join_keys, how)
    return (
        on.scatter(df, spread_by)
        .join(on.replicate(lookup), [*join_keys, _SALT], how)
        .drop(_SALT)
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, left_skew: SkewedKeys, right_skew: SkewedKeys
) -> DataFrame:
    """Perform a many-to-many left join, salting the skewed keys of each side."""

    def join_with_salt(
        df: DataFrame, lookup: DataFrame, on: SkewedKeys, how: str
    ) -> DataFrame:
        if not on:
            return salted_join(df, lookup, on, on.keys[0], how)
        salted = on.scatter(df.withColumn("_row_hash", xxhash64("*")), "_row_hash")
        # This join has a high fan-out, so prevent Spark from coalescing partitions that look small.
        join_keys = [*on.keys, _SALT]
        num_partitions = get_shuffle_partitions(df.sparkSession)
        repartitioned, replicated = (
            side.repartition(num_partitions, *join_keys)
            for side in (salted, on.replicate(lookup))
        )
        return repartitioned.join(replicated, join_keys, how).drop(_SALT, "_row_hash")

    if not right_skew:
        return join_with_salt(left, right, left_skew, "left")
    # These keys always match on the right, so an inner join with swapped sides loses no left rows.
    should_swap = right_skew.is_heavy & all_of(
        col(key).isNotNull() for key in right_skew.keys
    )
    swapped = join_with_salt(
        right.filter(should_swap), left.filter(should_swap), right_skew, "inner"
    )
    return join_with_salt(
        left.filter(~should_swap), right.filter(~should_swap), left_skew, "left"
    ).unionByName(swapped)


def with_group_total(
    df: DataFrame, skewed_keys: SkewedKeys, value: str, total: str, spread_by: str
) -> DataFrame:
    """Add the per-group sum of ``value`` to every row as the column ``total``.

    A group with only null values totals 0, and rows with a null key get a null total. A window
    would give the same result, but would shuffle an entire group into one task.
    """
    keys = list(skewed_keys.keys)
    has_key = all_of(col(key).isNotNull() for key in keys)
    rows = df
    totals = df.groupBy(*keys).agg(when(has_key, or_zero(F.sum(value))).alias(total))
    if skewed_keys:
        rows, totals, keys = (
            skewed_keys.scatter(df, spread_by),
            skewed_keys.replicate(totals),
            [*keys, _SALT],
        )
    # Joining on a struct keeps Spark from filtering null keys out of one side only. Both sides then
    # share the same input plan, so its shuffles are reused.
    join_key = struct(*keys).alias("_group")
    return (
        rows.select("*", join_key)
        .join(totals.select(join_key, total), "_group")
        .drop("_group", _SALT)
    )
