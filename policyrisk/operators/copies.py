"""Finding the copies among wide rows, without shuffling the rows that have none.

``distinct`` keeps all rows of a task in a hash table, spills them, and shuffles them. Here only hashes
are counted. A row whose hash occurs once has no copy and stays where it is; the others are compared
value by value. So the result is exact, at the price of reading the rows three times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64, zeroifnull

from policyrisk.functions.names import quoted
from policyrisk.sources.scratch import materialize

# Repeated hashes are marked in a broadcast bitmap with at most this many 64-bit words. The fuller it
# gets, the more rows without a copy are compared as well: 3% of them at two million repeated hashes.
BITMAP_WORDS = 2**20


class DuplicateDetector:
    """Tells the rows that are alone with their values in ``columns`` from those that may not be.

    ``rows`` must give the same values whenever it is read, and should be cheap to read.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._hash = xxhash64(*map(quoted, columns)).alias("_hash")
        self._word = expr(f"pmod(shiftright(_hash, 6), {BITMAP_WORDS})")
        self._bit = expr("shiftleft(1L, int(_hash & 63))")
        repeated = rows.groupBy(self._hash).count().filter("count > 1")
        bitmap = repeated.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bit).alias("_marks")
        )
        self._bitmap = broadcast(materialize(bitmap))

    def alone(self, rows: DataFrame) -> DataFrame:
        """The rows that surely have no copy. As in grouped rows, -0.0 becomes 0.0."""
        fractions = (name for name, kind in rows.dtypes if kind in ("float", "double"))
        unsigned_zeros = {
            name: expr(f"{quoted(name)} + float(0)") for name in fractions
        }
        return self._sifted(rows, False).withColumns(unsigned_zeros)

    def suspects(self, rows: DataFrame) -> DataFrame:
        """All other rows. Equal rows are always among these together."""
        return self._sifted(rows, True)

    def _sifted(self, rows: DataFrame, marked: bool) -> DataFrame:
        joined = rows.select("*", self._hash).join(
            self._bitmap, self._word == col("_word"), "left"
        )
        is_marked = zeroifnull("_marks").bitwiseAND(self._bit) != 0
        return joined.filter(is_marked == marked).drop("_hash", "_word", "_marks")


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """The same rows as ``rows.distinct()``, for a wide table that is cheap to read."""
    sieve = DuplicateDetector(rows, rows.columns)
    return sieve.alone(rows).union(sieve.suspects(rows).distinct())
