"""Equi-joins that stay balanced when the join key is skewed.

A plain shuffle join sends all rows of a key to one task. Adaptive query execution can split that
task, but only if both inputs come directly from a shuffle and nothing downstream relies on
the join's partitioning. Neither holds for the common pattern here, "join a per-advertiser
aggregate back, then group by advertiser again". The joins below therefore add a synthetic
join key, which gives each input a fresh shuffle that no adjacent operator can reuse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelfrank.functions.bits import single_bit_mask
from shelfrank.operators.sizing import fits_broadcast

NUM_SALTS = 16

# The prefilter bitmap has at most 2**20 rows of two longs (16 MB), regardless of input size.
PREFILTER_BITS = 20


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``df.join(other, keys, how)``, splitting the hot keys of ``df`` across as many tasks as needed.

    Nothing is replicated for non-skewed keys, and Spark still broadcasts a side that is small enough.
    Each key must have the same type on both sides, since equal values of different types hash differently.
    """
    _validate_join_key_types(df, other, keys)
    key_hash = F.xxhash64(*keys)
    df, other = (side.withColumn("_route", key_hash) for side in (df, other))
    return df.join(other, [*keys, "_route"], how).drop("_route")


def sieve(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``lookup`` and rows whose keys definitely are not.

    Uses a fixed-size broadcast bitmap (a single-hash Bloom filter) to avoid shuffling rows that cannot
    match. All rows of a key go to the same output. As ``lookup`` nears 67 million keys the bitmap
    saturates and false positives increase, which costs time but does not affect correctness.
    """
    _validate_join_key_types(df, lookup, keys)
    key_hash = F.xxhash64(*keys)
    slot = F.shiftrightunsigned(key_hash, 64 - PREFILTER_BITS)
    bit_mask = single_bit_mask(key_hash)
    bitmap = F.broadcast(
        lookup.groupBy(slot.alias("_slot")).agg(F.bit_or(bit_mask).alias("_marks"))
    )
    might_match = (slot == F.col("_slot")) & (F.col("_marks").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap, might_match, "left_semi"), df.join(
        bitmap, might_match, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` are in ``lookup``, plus false positives. A broadcastable ``df`` is left unfiltered."""
    return df if fits_broadcast(df) else sieve(df, lookup, keys)[0]


def prefiltered_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left_semi`` ``skew_join`` where few rows of ``df`` are expected to match.

    Unless one side is small enough to broadcast, ``df`` is prefiltered with ``sieve`` before the shuffle.
    """
    return skew_join(
        df if fits_broadcast(other) else prefilter_by_keys(df, other, keys),
        other,
        keys,
        how,
    )


def salted_semi_join(
    df: DataFrame, lookup: DataFrame, key: str, num_salts: int = NUM_SALTS
) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` is in a much smaller ``lookup``, preserving all columns.

    Duplicate lookup keys do not multiply rows, and null keys never match. A lookup within the
    broadcast threshold is broadcast, so ``df`` is not shuffled. A larger one is replicated
    ``num_salts`` times, and each row is salted by a hash of its values and input partition id. This
    spreads even identical rows, while keeping the salt deterministic across task retries.
    """
    lookup = lookup.select(key).filter(F.col(key).isNotNull())
    if fits_broadcast(lookup):
        matched = df.join(F.broadcast(lookup), key, "left_semi")
    else:
        hash_columns = [
            _quote_identifier(field.name)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salted = df.withColumn(
            "_salt",
            F.pmod(F.hash(*hash_columns, F.spark_partition_id()), F.lit(num_salts)),
        )
        replicated_lookup = lookup.distinct().withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        matched = salted.join(replicated_lookup, [key, "_salt"], "left_semi")
    return matched.select(*map(_quote_identifier, df.columns))


def _validate_join_key_types(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> None:
    for key in keys:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (df, other)
        )
        if left_type != right_type:
            raise TypeError(
                f"Join key {key} is {left_type} on one side and {right_type} on the other"
            )


def _quote_identifier(name: str) -> str:
    """Quote a column name so that Spark reads it literally, since extra log column names may contain dots."""
    return "`" + name.replace("`", "``") + "`"
