"""Lookup joins that tolerate heavy skew, such as a single key accounting for a third of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tabkiln.functions import sql
from tabkiln.runtime import materialize

BROADCAST_LIMIT_KEY = "spark.tabkiln.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Hot keys are detected by sampling. They only affect how the join is partitioned, never its result.
HOT_KEY_SAMPLE_FRACTION = 0.001
HOT_KEY_MIN_COUNT = 10
MAX_HOT_KEYS = 1000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


@dataclass
class Lookup:
    """A lookup table with one row per `key`, and its measured size in bytes.

    For a table too large to broadcast, `hot` holds the hashes of the hot keys in the DataFrame passed to `expecting`.
    """

    table: DataFrame
    size: int
    hot: list[int] = field(default_factory=list)

    @classmethod
    def measure(cls, lookup_df: DataFrame) -> Lookup:
        return cls(
            lookup_df,
            lookup_df.selectExpr(_size_in_bytes_sql(lookup_df)).first()[0] or 0,
        )

    @property
    def fits_in_broadcast(self) -> bool:
        return self.size <= broadcast_limit(self.table.sparkSession)

    def expecting(self, df: DataFrame, join_key: str) -> Lookup:
        """Return a lookup prepared for the key skew in `df`. Streams cannot be sampled, so they reuse the known hot keys."""
        if self.fits_in_broadcast or df.isStreaming:
            return self
        return replace(self, hot=find_hot_keys(df, self._as_key(join_key)))

    def attach(self, df: DataFrame, join_key: str, how: str = "left") -> DataFrame:
        """Join the lookup's value columns onto `df` using the SQL expression `join_key`. Null keys never match.

        Uses a broadcast join if the table is within the broadcast limit, and a salted join otherwise.
        """
        if not self.fits_in_broadcast:
            return salted_join(df, self.table, self._as_key(join_key), self.hot, how)
        lookup_df = broadcast(self.table.withColumnRenamed("key", "_key"))
        return (
            df.withColumn("_key", F.expr(self._as_key(join_key)))
            .join(lookup_df, "_key", how)
            .drop("_key")
        )

    def _as_key(self, expr: str) -> str:
        return f"CAST({expr} AS {self.table.schema['key'].dataType.simpleString()})"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_key_hashes: Sequence[int],
    how: str = "left",
) -> DataFrame:
    """Sort-merge join on the lookup's unique `key`, salting hot keys to spread their rows across partitions."""
    is_hot = (
        f"xxhash64(_key) IN ({', '.join(map(sql.literal, hot_key_hashes))})"
        if hot_key_hashes
        else "FALSE"
    )
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by source partition also splits up duplicate rows, which a row hash would not.
    salt = F.expr(f"IF({is_hot}, spark_partition_id() % {num_salts}, 0)")
    exploded_salts = F.expr(f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))")
    salted_df = df.withColumn("_key", F.expr(join_key)).withColumn("_salt", salt)
    replicated_df = lookup_df.withColumnRenamed("key", "_key").withColumn(
        "_salt", exploded_salts
    )
    return salted_df.join(replicated_df.hint("merge"), ["_key", "_salt"], how).drop(
        "_key", "_salt"
    )


def _size_in_bytes_sql(lookup_df: DataFrame) -> str:
    """Build a SQL aggregate that estimates a table's size in bytes, assuming all columns except `key` are numeric."""
    return f"sum({16 * len(lookup_df.columns)} + coalesce(octet_length(CAST(key AS STRING)), 0))"


def find_hot_keys(df: DataFrame, join_key: str) -> list[int]:
    """Return hashes of the most frequent sampled values of the SQL expression `join_key`, including null."""
    counts_df = (
        df.selectExpr(f"xxhash64({join_key}) AS hash")
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys_df = (
        counts_df.filter(col("count") >= HOT_KEY_MIN_COUNT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.hash for row in hot_keys_df.collect()]


def lookups_by_column(
    long_df: DataFrame, source_df: DataFrame, columns: Mapping[int, str]
) -> dict[str, Lookup]:
    """Split (position, key, ...) rows into one lookup per column. `columns` maps positions to names in `source_df`."""
    materialized_df = materialize(long_df)
    sizes = dict(
        materialized_df.groupBy("position")
        .agg(F.expr(_size_in_bytes_sql(materialized_df)))
        .collect()
    )
    lookups = {}
    for position, name in columns.items():
        lookup_df = materialized_df.filter(f"position = {position}").drop("position")
        lookups[name] = Lookup(lookup_df, sizes.get(position, 0)).expecting(
            source_df, sql.null_if_nan(source_df, name)
        )
    return lookups
