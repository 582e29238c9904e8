"""Feature matrices for the two models, and their one-hot encoding vocabulary."""

from dataclasses import dataclass
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, concat_ws, lit

from policyrisk import rules
from policyrisk.operators.encoding import (
    LEVEL_ORDER,
    Encoding,
    count_levels,
    fill_and_truncate,
    sparse_one_hot,
)
from policyrisk.operators.ranking import number_rows
from policyrisk.schema import POLICY_ID, TRANSACTION_COLUMNS
from policyrisk.sources.scratch import materialize
from policyrisk.sources.store import Store
from policyrisk.sources.tables import create_small_dataframe

# Spark and Parquet perform poorly on tables with more columns than this.
INDICATORS_PER_TABLE = 1000


@dataclass(frozen=True)
class MatrixSpec:
    """The columns of a feature matrix to cast to integers (including labels) and to one-hot encode."""

    name: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...]

    def sparse(self, policies: DataFrame) -> DataFrame:
        """Return the numeric columns and a sorted ``indicators`` array. The schema is data-independent."""
        rows = policies.withColumn("indicators", sparse_one_hot(self.categories))
        return fill_and_truncate(
            rows.selectExpr(POLICY_ID, *self.numbers, "indicators"), self.numbers
        )

    def wide(self, policies: DataFrame) -> DataFrame:
        """Return the numeric columns and a 0/1 indicator column for every observed level."""
        return Encoding.learn(policies, self.numbers, self.categories).widen(
            policies, [POLICY_ID]
        )

    def wide_like(self, policies: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Return the wide matrix for new policies, with exactly the columns of a stored vocabulary."""
        encoding = Encoding.of_levels(
            vocabulary.orderBy("level_no"), self.numbers, self.categories
        )
        return encoding.widen(policies, [POLICY_ID])

    def publish(self, policies: DataFrame, store: Store) -> DataFrame:
        """Write the wide matrix, split across tables as needed, and return the sparse matrix.

        The table ``name`` holds the numeric columns and the first ``INDICATORS_PER_TABLE`` indicators.
        The rest go to ``name_2``, ``name_3`` and so on, each with one row per policy.
        """
        policies = materialize(
            policies.selectExpr(POLICY_ID, *self.numbers, *self.categories)
        )
        column_no = array_position(lit(list(self.categories)), col("column_name"))
        levels = count_levels(policies, self.categories).orderBy(
            column_no, *LEVEL_ORDER
        )
        batches = batched(
            (level[:2] for level in levels.toLocalIterator()), INDICATORS_PER_TABLE
        )
        first_encoding = Encoding(self.numbers, next(batches, ()))
        encodings = chain([first_encoding], (Encoding((), batch) for batch in batches))
        with store.load() as load:
            tables = []
            for part_no, encoding in enumerate(encodings, start=1):
                tables.append(
                    (part_no, self.name if part_no == 1 else f"{self.name}_{part_no}")
                )
                load.replace(tables[-1][1], encoding.widen(policies, [POLICY_ID]))
            load.replace(
                f"{self.name}_parts",
                create_small_dataframe(store.spark, tables, "part_no int, name string"),
            )
        return self.sparse(policies)

    def read_parts(self, store: Store) -> list[DataFrame]:
        """Read the tables last written by ``publish``. Join them on policy ID to get the wide matrix."""
        return [
            store.read(name)
            for _, name in sorted(store.read(f"{self.name}_parts").collect())
        ]


CLAIMS_MATRIX = MatrixSpec(
    "claims_matrix", rules.NUMERIC_COLUMNS, rules.CATEGORICAL_COLUMNS
)

# Numeric columns from the source transactions come first, then those derived during preparation.
ENDORSEMENT_MATRIX = MatrixSpec(
    "endorsement_matrix",
    (
        *(name for name in rules.NUMERIC_COLUMNS if name in TRANSACTION_COLUMNS),
        rules.EARLY_ENDORSEMENT,
        "written_premium_amt",
        "has_garaging_address_2",
    ),
    rules.SHARED_CATEGORICAL_COLUMNS,
)


def build_vocabulary(policies: DataFrame) -> DataFrame:
    """Return every observed categorical level with its indicator name, ordinal and policy count."""
    levels = count_levels(policies, rules.CATEGORICAL_COLUMNS)
    return number_rows(levels, ["column_name"], LEVEL_ORDER, "level_no").select(
        "column_name",
        "level_value",
        concat_ws("_", "column_name", "level_value").alias("indicator"),
        col("level_no").cast("int"),
        col("count").alias("policies"),
    )
