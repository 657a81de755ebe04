"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
_LOOP_SIZE = 8
# Target number of hash buckets (cells) across all shards for numbering slots. Each shard gets at least two.
_CELLS = 2**16
MAX_SHARDS = 2**20


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a zero-based shard. A new shard takes an equal share of keys; no other keys move."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}.")
    initial_state = _jump_state(
        key.cast("bigint"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    )
    # Make the result non-nullable, or Spark evaluates it twice when it is used as a join key.
    return F.coalesce(
        _iterate_jumps(initial_state, num_shards, jumps=num_shards)["shard"].cast(
            "int"
        ),
        F.lit(0),
    )


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a stable key of any type. All null keys map to the same shard."""
    return jump_hash(F.xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, giving a deterministic pseudorandom order in which
    duplicate rows are consecutive. To avoid sorting a whole shard or key in one task, rows are numbered
    within hash-range buckets, then offset by the row count of the preceding buckets.
    """
    row_string = F.col("row").cast("string")
    bucket_bits = max((_CELLS // num_shards).bit_length() - 1, 1)
    bucketed = (
        df.drop("shard", "slot")
        .select(
            F.struct("*").alias("row"),
            shard_for_key(F.col(key), num_shards).alias("shard"),
        )
        .withColumn("hash", F.xxhash64(row_string))
        .withColumn("cell", F.shiftright("hash", 64 - bucket_bits))
    )

    bucket_size = F.col("count")
    offset = (
        F.sum(bucket_size).over(Window.partitionBy("shard").orderBy("cell"))
        - bucket_size
    )
    bucket_offsets = (
        bucketed.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", offset.alias("first_slot"))
    )
    # Break ties by digest. Sort keys are shuffled too, so using the full content would shuffle each row twice.
    bucket_window = Window.partitionBy("shard", "cell").orderBy(
        "hash", F.unhex(F.sha2(row_string, 256))
    )
    return (
        bucketed.withColumn("place", F.row_number().over(bucket_window) - 1)
        .join(F.broadcast(bucket_offsets), ["shard", "cell"])
        .select("row.*", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": shard_for_key(F.col(key), num_shards),
        "new_shard": shard_for_key(F.col(key), new_num_shards),
    }
    return df.withColumns(shard_columns).filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Large shards are split across several files."""
    sharded = df.withColumn("shard", shard_for_key(F.col(key), num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _jump_state(rng_state: Column, shard: Column, target: Column) -> Column:
    return F.struct(
        rng_state.alias("random"), shard.alias("shard"), target.alias("target")
    )


def _iterate_jumps(state: Column, num_shards: int, jumps: int) -> Column:
    """Build nested loops that allow ``jumps`` jumps. Unused jumps are skipped, so the cost is O(log num_shards)."""
    if jumps == 1:
        rng_state = _next_random(state["random"])
        stride = 2.0**31 / (F.shiftrightunsigned(rng_state, 33) + 1)
        return _jump_state(
            rng_state, state["target"], F.floor((state["target"] + 1) * stride)
        )

    def advance_state(acc: Column, _: Column) -> Column:
        next_state = _iterate_jumps(acc, num_shards, -(-jumps // _LOOP_SIZE))
        return F.when(acc["target"] < num_shards, next_state).otherwise(acc)

    return F.aggregate(F.array_repeat(F.lit(0), _LOOP_SIZE), state, advance_state)


def _next_random(value: Column) -> Column:
    """Compute ``value * _LCG_MULTIPLIER + 1`` modulo 2^64 in 32-bit halves, since ANSI mode fails on overflow."""
    high = F.shiftright(value, 32)
    low = value.bitwiseAND(_LOW_32_MASK)
    # Treat the multiplier's low half as signed so that the products below cannot overflow a bigint.
    multiplier_low = (_LCG_MULTIPLIER + 2**31) % 2**32 - 2**31
    multiplier_high = (_LCG_MULTIPLIER - multiplier_low) >> 32
    result_low = low * multiplier_low + 1
    result_high = (
        high * multiplier_low + low * multiplier_high + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))
