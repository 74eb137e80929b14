"""Row-level joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillhouse.operators.partitioning import (
    get_num_shuffle_partitions,
    repartition_for_parallelism,
)
from tillhouse.sources.folders import materialize
from tillhouse.sources.sizing import parse_byte_size

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)
_PROBES_PER_PARTITION = 1000
_FILTER_WORDS = 2**18


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` with one row per key. Supports inner, left, semi and anti joins.

    The lookup is broadcast only if its measured size is within the session's broadcast threshold.
    Otherwise both sides are shuffled, with the facts' hot keys salted.
    """
    broadcast_threshold = parse_byte_size(
        facts.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if broadcast_threshold >= 0 and _size_in_bytes(lookup) <= broadcast_threshold:
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``facts`` and replicates their lookup rows per salt value."""
    hot_keys = broadcast(_find_hot_keys(facts, on))
    salted_facts = _with_salt(facts, hot_keys, on)
    n_salts = coalesce("_ways", lit(1))
    salted_lookup = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Repartition explicitly: duplicate rows compress so well that AQE would coalesce their partitions again.
    join_keys = [*on, "_salt"]
    return (
        repartition_for_parallelism(salted_facts, join_keys)
        .join(
            repartition_for_parallelism(salted_lookup.drop("_ways"), join_keys),
            join_keys,
            how,
        )
        .drop("_salt")
    )


def repartition_with_salt(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Repartition ``facts`` by key and an added ``_salt`` column, which splits only hot keys across partitions."""
    return repartition_for_parallelism(
        _with_salt(facts, broadcast(_find_hot_keys(facts, on)), on), [*on, "_salt"]
    )


def mark_possible_matches(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the Bloom filter flag ``flag_col``, which is false only if the key is definitely not in ``lookup``.

    The facts are not shuffled. The lookup keys, whose types must match those in ``facts``, are hashed into a
    fixed-size bitset that is broadcast. The false positive rate grows with the number of keys.
    """
    word_idx = pmod(xxhash64(*on), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(*on), lit(64))
    )
    bloom_filter = materialize(
        lookup.groupBy(word_idx.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined = facts.join(broadcast(bloom_filter), word_idx == col("_word"), "left")
    return joined.withColumn(
        flag_col, coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on one or more keys using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        [
            col(key).eqNullSafe(col(right_key))
            for key, right_key in right_aliases.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _with_salt(facts: DataFrame, hot_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    # The input partition ID spreads identical rows and, unlike a random number, is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), coalesce("_ways", lit(1)))
    return (
        facts.join(hot_keys, list(on), "left").withColumn("_salt", salt).drop("_ways")
    )


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that fill over a quarter of a shuffle partition, with the number of salt values for each.

    There are at most about four per partition. They are estimated from a sample; sampling error can
    affect partition balance but never the join result.
    """
    sample_size = _PROBES_PER_PARTITION * get_num_shuffle_partitions(facts.sparkSession)
    sample = facts.select(*on).sample(
        min(1.0, sample_size / max(facts.count(), 1)), seed=0
    )
    n_salts = ceil(count("*") * 4 / _PROBES_PER_PARTITION).cast("int")
    return materialize(
        sample.groupBy(*on).agg(n_salts.alias("_ways")).filter(col("_ways") > 1)
    )


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size: 8 bytes per row and per field, plus all variable-length values."""
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    return df.agg(F.sum(sum(lengths, lit(8 + 8 * len(df.columns))))).first()[0] or 0
