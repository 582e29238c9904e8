"""Feature encoding: earliest values per key, one-hot indicators, wide matrices and feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    struct,
    unix_date,
    unwrap_udt,
    when,
)
from pyspark.sql.types import NumericType

from policyrisk.functions.names import literal, quoted
from policyrisk.functions.values import whole_number
from policyrisk.operators.profiling import unpivot_columns

FEATURES, CODES = "features", "feature_codes"
LEVEL_ORDER = ("level_number", "level_value")

# A model or single wide table holds its vocabulary in memory, so free text in a categorical column must
# fail fast. This session setting overrides the limit. Indicator lists and stored matrices have no limit.
MAX_LEVELS_SETTING = "spark.policyrisk.maxLevels"
MAX_LEVELS = 10_000

# Up to this many levels, comparing values directly is cheaper than building and hashing indicator names.
MAX_COMPARED_LEVELS = 500


class TooManyLevels(ValueError):
    """Raised when the total cardinality of the categorical columns exceeds the limit."""


def get_earliest_values(
    df: DataFrame, key: str, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the earliest non-null value of each column, chosen independently.

    Null dates sort last, and ties resolve to the smallest value. This is a plain aggregation, so
    each task shuffles one row per key regardless of how many it read.
    """
    dated_df = df.withColumn(
        "_day", coalesce(unix_date(date_col), lit(2**31 - 1)).cast("bigint")
    )
    dated_df = dated_df.withColumns(
        {
            "_day_text": expr(f"lpad(hex(_day + {2**31}), 8, '0')"),
            "_day_bits": expr(f"shiftleft(_day, 32) + {2**31}"),
        }
    )
    dtypes = dict(df.dtypes)
    return dated_df.groupBy(key).agg(
        *(_earliest_value(quoted(name), dtypes[name]).alias(name) for name in columns)
    )


def _earliest_value(value_expr: str, dtype: str) -> Column:
    """Build an aggregate that returns the value of the minimum (day, non-null value) pair.

    Where the type allows, the pair is packed into a string or bigint: far cheaper to compare and shuffle than a struct.
    """
    if dtype == "string":
        return expr(f"substring(min(concat(_day_text, {value_expr})), 9)")
    if dtype == "int":
        return expr(f"int((min(_day_bits + {value_expr}) & {2**32 - 1}) - {2**31})")
    return expr(
        f"(min(struct(_day, {value_expr} AS value)) FILTER (WHERE {value_expr} IS NOT NULL)).value"
    )


def fill_and_truncate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Truncate the columns towards zero and replace nulls with 0."""
    return df.withColumns({name: whole_number(name) for name in columns})


def sparse_one_hot(columns: Sequence[str]) -> Column:
    """Return a sparse one-hot encoding: a sorted array with ``<column>_<value>`` for each non-null column."""
    name_exprs = (
        f"concat({literal(name)}, '_', string({quoted(name)}))" for name in columns
    )
    return expr(f"sort_array(array_compact(array({', '.join(name_exprs)})))")


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each ``column_name`` and non-null ``level_value``.

    ``LEVEL_ORDER`` sorts the levels of numeric columns numerically and all others by code point.
    """
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    numeric_value = when(
        col("column_name").isin(numeric_cols), col("level_value").try_cast("double")
    )
    return (
        unpivot_columns(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name", col("value").alias("level_value"))
        .count()
        .withColumn("level_number", numeric_value)
    )


@dataclass(frozen=True)
class Encoding:
    """A fixed feature layout: integer-valued columns followed by one indicator per (column, value)."""

    numbers: tuple[str, ...]
    levels: tuple[tuple[str, str], ...]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        max_levels: int | None = None,
    ) -> "Encoding":
        """Fit an encoding on every level in ``df``, without dropping a reference level.

        Raises ``TooManyLevels`` above ``max_levels``, which defaults to the session's ``MAX_LEVELS_SETTING``.
        """
        levels_df = count_levels(df, categorical_cols).orderBy(*LEVEL_ORDER)
        return cls.of_levels(levels_df, numeric_cols, categorical_cols, max_levels)

    @classmethod
    def of_levels(
        cls,
        levels_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        max_levels: int | None = None,
    ) -> "Encoding":
        """Build an encoding from a sorted DataFrame of ``column_name`` and ``level_value``."""
        max_levels = max_levels or int(
            levels_df.sparkSession.conf.get(MAX_LEVELS_SETTING, str(MAX_LEVELS))
        )
        levels = levels_df.select("column_name", "level_value").take(max_levels + 1)
        if len(levels) > max_levels:
            raise TooManyLevels(
                f"The categories have over {max_levels} levels. "
                f"Unless there is free text in them, raise {MAX_LEVELS_SETTING}."
            )
        ordered_levels = (
            tuple(level)
            for name in categorical_cols
            for level in levels
            if level.column_name == name
        )
        return cls(tuple(numeric_cols), tuple(ordered_levels))

    @property
    def indicators(self) -> list[str]:
        """The names of the one-hot indicator features."""
        return [f"{column}_{value}" for column, value in self.levels]

    @property
    def features(self) -> list[str]:
        """The names of all features, in vector order."""
        return [*self.numbers, *self.indicators]

    @property
    def sources(self) -> list[str]:
        """The source column of each feature."""
        return [*self.numbers, *(column for column, _ in self.levels)]

    def widen(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select ``passthrough_cols`` and one named column per feature. Unseen levels encode as all zeros."""
        names = [*passthrough_cols, *self.features]
        if len(set(names)) < len(names):
            raise ValueError("Two columns of the wide matrix would have the same name.")
        indicators = (
            expr(f"int(string({quoted(c)}) <=> {literal(value)})")
            for c, value in self.levels
        )
        return df.select(
            *passthrough_cols, *map(whole_number, self.numbers), *indicators
        ).toDF(*names)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``CODES`` struct with the row's numeric values (``numbers``) and level indices (``levels``).

        Its size is independent of the vocabulary size. Supports streaming DataFrames.
        """
        numeric_values = array(*map(whole_number, self.numbers)).cast("array<double>")
        if len(self.levels) > MAX_COMPARED_LEVELS:
            df = self._with_one_hot(df)
            level_indices = unwrap_udt("_one_hot")["indices"]
        else:
            level_indices = self._level_places()
        codes = struct(numeric_values.alias("numbers"), level_indices.alias("levels"))
        return df.withColumn(CODES, codes).drop("_one_hot")

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the features as an MLlib vector column named ``FEATURES``. Supports streaming DataFrames."""
        numeric_cols = {
            f"_number_{i}": whole_number(name) for i, name in enumerate(self.numbers)
        }
        input_cols = [*numeric_cols, "_one_hot"] if self.levels else list(numeric_cols)
        assembler = VectorAssembler(inputCols=input_cols, outputCol=FEATURES)
        return assembler.transform(
            self._with_one_hot(df).withColumns(numeric_cols)
        ).drop(*input_cols)

    def _level_places(self) -> Column:
        """Return a row's level indices in ascending order, using one map lookup per categorical column."""
        map_entries: dict[str, list[str]] = {}
        for index, (column, value) in enumerate(self.levels):
            map_entries.setdefault(quoted(column), []).append(
                f"{literal(value)}, {index}"
            )
        lookups = (
            f"map({', '.join(entries)})[string({column})]"
            for column, entries in map_entries.items()
        )
        return expr(
            f"sort_array(array_compact(CAST(array({', '.join(lookups)}) AS array<int>)))"
        )

    def _with_one_hot(self, df: DataFrame) -> DataFrame:
        """Add the indicators, if any, as a sparse vector, using a hash lookup for each level."""
        if not self.levels:
            return df
        categorical_cols = list(dict.fromkeys(column for column, _ in self.levels))
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.indicators, "_levels", "_one_hot"
        )
        return vectorizer.transform(
            df.withColumn("_levels", sparse_one_hot(categorical_cols))
        ).drop("_levels")
