"""Stable shard assignment by jump consistent hashing, using only built-in functions.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
Each key seeds a generator that determines the shard counts at which the key jumps to the newest shard.
No hash ring is needed, and going from n to n + 1 shards moves 1/(n + 1) of the rows, all to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.columns import doc_id, to_utf8_bytes
from wardhouse.llm.prefix_sums import with_exclusive_prefix_sum
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. Even with 2^31 shards, the probability of 100 jumps is below 10^-33.
_MAX_JUMPS = 100
_UINT32_MASK = 0xFFFFFFFF
_BANDS_PER_TASK = 8


def _next_state(high: Column, low: Column, shard: Column) -> Column:
    """Advance the generator one step, using 32-bit halves of its state so that no product overflows a long."""
    factor_high = (LCG_MULTIPLIER >> 32) + 1
    factor_low = (LCG_MULTIPLIER & _UINT32_MASK) - (1 << 32)
    low_product = low * factor_low + 1
    cross_terms = (high * factor_low).bitwiseAND(_UINT32_MASK) + (
        low * factor_high
    ).bitwiseAND(_UINT32_MASK)
    return F.struct(
        (cross_terms + F.shiftright(low_product, 32))
        .bitwiseAND(_UINT32_MASK)
        .alias("high"),
        low_product.bitwiseAND(_UINT32_MASK).alias("low"),
        shard.alias("shard"),
    )


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit `key`, matching the reference implementation. Null is treated as 0."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def next_shard(state: Column) -> Column:
        return F.floor(
            (state.shard + 1)
            * (F.lit(float(1 << 31)) / (F.shiftright(state.high, 1) + 1))
        )

    def jump(state: Column, _: Column) -> Column:
        return F.when(
            next_shard(state) < num_shards,
            _next_state(state.high, state.low, next_shard(state)),
        ).otherwise(state)

    def finish(state: Column) -> Column:
        return F.when(next_shard(state) >= num_shards, state.shard).otherwise(
            F.raise_error("a key is still jumping")
        )

    seed = F.coalesce(key.cast("long"), F.lit(0))
    initial = _next_state(
        F.shiftrightunsigned(seed, 32),
        seed.bitwiseAND(_UINT32_MASK),
        F.lit(0).cast("long"),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards - 1, _MAX_JUMPS)), initial, jump, finish
    ).cast("int")


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(doc_id(), F.lit(seed))


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a shard and a slot within that shard.

    Returns one row per input row: doc_id, size (UTF-8 bytes plus a terminator), text_crc32, shard and slot.

    The shard depends only on doc_id and the shard count, so identical texts may be in different shards.
    Slots are consecutive from 0, in an order shuffled by `seed`; duplicate rows get adjacent slots.
    A null text is treated as empty and a null doc_id gets the same shard as 0. A shard need not fit in one task.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    sharded = materialize(
        documents.select(
            doc_id(),
            (F.length(to_utf8_bytes()).cast("long") + 1).alias("size"),
            F.crc32(to_utf8_bytes()).alias("text_crc32"),
            jump_hash(doc_id(), num_shards).alias("shard"),
            _shuffle_key(seed).alias("position"),
        )
    )
    band_bits = max(
        1,
        (
            _BANDS_PER_TASK
            * get_shuffle_partitions(documents.sparkSession)
            // num_shards
        ).bit_length(),
    )
    band = F.shiftright("position", 64 - band_bits)
    with_slots = with_exclusive_prefix_sum(
        sharded,
        "slot",
        F.lit(1),
        "shard",
        band,
        ["position", "doc_id", "text_crc32", "size"],
    )
    return with_slots.drop("position")


def write_shards(
    documents: DataFrame, path: str, num_shards: int, seed: int = 0
) -> None:
    """Write the documents as Parquet to a new `path`, partitioned by `shard`, with files in slot order.

    An existing `shard` column is replaced.
    """
    sort_cols = [F.col("shard"), _shuffle_key(seed)]
    sharded = documents.withColumn("shard", jump_hash(doc_id(), num_shards))
    sharded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(path, partitionBy="shard")
