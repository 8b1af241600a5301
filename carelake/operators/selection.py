"""Exact order statistics per group without gathering a group into one task.

``lower_median`` finds, for every group, the value of rank ceil(n/2) in
ascending order by radix selection: each pass narrows the candidate values to
one 16-bit digit, for as many digits as the values' span needs.  A pass is a grouped count over (group, digit),
combined map-side, plus a window over at most 65,536 digit counts per group,
so memory per task is bounded however large a group grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage

_DIGIT_BITS = 16


def kth_smallest(df: DataFrame, keys: Sequence[str], value: str, k: DataFrame) -> DataFrame:
    """For each group of ``k`` (keys + ``k`` column, 1-based rank), the value of that rank.

    ``value`` must be a long column of ``df``; NULL values are ignored.  The
    values are shifted by their global minimum, and only the 16-bit digits the
    global span needs are selected, most significant first.
    """
    keys = list(keys)
    data = cut_lineage(df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull()))
    low, high = data.agg(F.min("_v"), F.max("_v")).first()
    if low is None:
        return k.select(*keys, F.lit(None).cast("long").alias(value)).filter(F.lit(False))
    data = data.select(*keys, (F.col("_v") - F.lit(low)).alias("_u"))
    span_bits = max(int(high - low).bit_length(), 1)
    shifts = list(range(((span_bits - 1) // _DIGIT_BITS) * _DIGIT_BITS, -1, -_DIGIT_BITS))
    state = k.select(*keys, F.col("k").alias("_rem"), F.lit(0).cast("long").alias("_prefix"))
    mask = (1 << _DIGIT_BITS) - 1
    for i, shift in enumerate(shifts):
        cand = data.join(state, on=keys, how="inner")
        if i > 0:
            cand = cand.filter(F.shiftright("_u", shift + _DIGIT_BITS) == F.col("_prefix"))
        digit = F.shiftright("_u", shift).bitwiseAND(F.lit(mask)).alias("_digit")
        hist = cand.groupBy(*keys, "_rem", "_prefix", digit).agg(F.count(F.lit(1)).alias("_cnt"))
        w = Window.partitionBy(*keys).orderBy("_digit").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.sum("_cnt").over(w))
        chosen = hist.filter((F.col("_cum") - F.col("_cnt") < F.col("_rem")) & (F.col("_rem") <= F.col("_cum")))
        state = chosen.select(
            *keys,
            (F.col("_rem") - (F.col("_cum") - F.col("_cnt"))).alias("_rem"),
            (F.shiftleft("_prefix", _DIGIT_BITS).bitwiseOR(F.col("_digit"))).alias("_prefix"))
        state = cut_lineage(state)
    return state.select(*keys, (F.col("_prefix") + F.lit(low)).alias(value))


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group, the lower middle non-NULL value (rank ceil(n/2)); groups without values are absent."""
    keys = list(keys)
    k = df.filter(F.col(value).isNotNull()).groupBy(*keys) \
        .agg(((F.count(F.lit(1)) + 1) / 2).cast("long").alias("k"))
    return kth_smallest(df, keys, value, k)
