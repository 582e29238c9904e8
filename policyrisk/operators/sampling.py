"""Random splits of exact size that depend only on the keys and a seed.

Keys are ordered by their seeded hash and split at exact ranks. Only the cutoff hashes are looked
up, so the rows themselves are neither sorted nor shuffled, and the result is a plain column
expression.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when, xxhash64

BUCKET_BITS = 12
MAX_STRATA = 32


def assign_random_splits(
    df: DataFrame,
    key: str,
    quantiles: Sequence[Fraction],
    seed: int,
    stratum: Column | None = None,
) -> Column:
    """Return a zero-based split index, splitting each stratum at ``quantiles`` with ranks rounded up.

    ``key`` is a unique integer column; XXH64 maps such keys one-to-one, so there are no ties.
    ``stratum`` is a low-cardinality integer; a null stratum gives a null split index. ``df`` is
    scanned twice and should be materialized.
    """
    key_hash = xxhash64(lit(seed), col(key).cast("bigint"))
    stratum = (lit(0) if stratum is None else stratum).cast("bigint")
    bucket = shiftright(key_hash, 64 - BUCKET_BITS)
    hashes = df.select(
        stratum.alias("stratum"), bucket.alias("bucket"), key_hash.alias("draw")
    )
    cutoffs_exceeded = (
        ((stratum == stratum_id) & (key_hash > cutoff)).cast("int")
        for stratum_id, cutoff in _find_hash_cutoffs(
            hashes.filter("stratum IS NOT NULL"), quantiles
        )
    )
    return when(stratum.isNotNull(), sum(cutoffs_exceeded, lit(0)))


def _find_hash_cutoffs(
    hashes: DataFrame, quantiles: Sequence[Fraction]
) -> list[tuple[int, int]]:
    """Return a (stratum, inclusive upper hash bound) pair for each stratum and quantile."""
    max_buckets = MAX_STRATA << BUCKET_BITS
    histogram = (
        hashes.groupBy("stratum", "bucket")
        .count()
        .orderBy("stratum", "bucket")
        .take(max_buckets + 1)
    )
    if len({row.stratum for row in histogram}) > MAX_STRATA:
        raise ValueError(f"A split takes at most {MAX_STRATA} strata.")

    locations = []
    for stratum, stratum_rows in groupby(histogram, key=lambda row: row.stratum):
        _, buckets, counts = zip(*stratum_rows)
        offsets = [0, *accumulate(counts)]
        for quantile in quantiles:
            rank = math.ceil(quantile * offsets[-1])
            bucket_index = bisect_left(offsets, rank) - 1
            locations.append(
                (stratum, buckets[bucket_index], rank - offsets[bucket_index])
            )
    if not locations:
        return []

    position = row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("draw")
    )
    candidates = (
        hashes.filter(col("bucket").isin([bucket for _, bucket, _ in locations]))
        .withColumn("position", position)
        .filter(col("position").isin([position for _, _, position in locations]))
    )
    hash_by_location = {
        (row.stratum, row.bucket, row.position): row.draw
        for row in candidates.collect()
    }
    return [(location[0], hash_by_location[location]) for location in locations]


def holdout(
    df: DataFrame, key: str, fraction: float, seed: int, eligible: Column | None = None
) -> Column:
    """Flag exactly ``fraction`` of the rows, or of the ``eligible`` rows, rounding the count up."""
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    stratum = None if eligible is None else when(eligible, 0)
    return assign_random_splits(
        df, key, [Fraction(str(fraction))], seed, stratum
    ).eqNullSafe(0)


def stratified_fold(
    df: DataFrame, key: str, label: Column, n_folds: int, seed: int
) -> Column:
    """Return a zero-based fold index, null for null labels. Per label, fold sizes differ by at most 1."""
    return assign_random_splits(
        df, key, [Fraction(i, n_folds) for i in range(1, n_folds)], seed, label
    )
