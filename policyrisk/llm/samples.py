"""Bounded, deterministic sampling for model fitting, independent of how a table is partitioned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

LOWEST_HASH, HIGHEST_HASH = -(2**63), 2**63 - 1

# The hash range is sized for this multiple of the requested keys, and grows by it if too few are found.
OVERSAMPLING_FACTOR = 4


def hash_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Return all rows of the ``n`` keys with the lowest hashes, adding the hash as ``draw``.

    Null counts as a key. A sort with a limit would send ``n`` rows from every partition to one task.
    Hashes are uniform, so the row count predicts the range of the lowest, and only that range is sorted.
    """
    if n < 1:
        raise ValueError("A sample needs at least one key.")
    hashed = df.withColumn("draw", xxhash64(lit(seed), key))
    fraction = n / max(df.count(), 1)
    while fraction < 1:
        fraction *= OVERSAMPLING_FACTOR
        candidates = hashed.filter(
            col("draw") <= min(LOWEST_HASH + int(fraction * 2**64), HIGHEST_HASH)
        )
        lowest_hashes = candidates.select("draw").distinct().orderBy("draw").limit(n)
        n_found, cutoff = lowest_hashes.agg(count("*"), F.max("draw")).first()
        if n_found == n:
            return hashed.filter(col("draw") <= cutoff)
    return hashed
