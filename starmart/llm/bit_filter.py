"""A fixed-size, single-hash Bloom filter for pruning most non-matching rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_SLOTS = 1 << 20


def with_may_match(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_hash: Column,
    num_slots: int = FILTER_SLOTS,
) -> DataFrame:
    """Add ``may_match``: true for every row whose 64-bit ``key_hash`` is in ``build_df``, plus a few false positives.

    At most ``num_slots`` 64-bit rows are broadcast, however large ``build_df`` is. A saturated filter passes every row.
    """
    slot = F.pmod(F.shiftright(key_hash, 6), F.lit(num_slots)).alias("_slot")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = build_df.groupBy(slot).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = probe_df.select("*", slot).join(F.broadcast(bitmap_df), "_slot", "left")
    return joined_df.select(
        *probe_df.columns, (F.col("_bits").bitwiseAND(bit_mask) != 0).alias("may_match")
    )
