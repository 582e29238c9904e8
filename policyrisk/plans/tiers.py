"""Volume tiers of territories and agencies."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from policyrisk.operators.joins import Lookup
from policyrisk.operators.tiers import volume_share, count_keys_by_code, with_tier
from policyrisk.plans.transactions import standardize
from policyrisk.schema import POLICY_ID
from policyrisk.session import run_concurrently
from policyrisk.sources.store import Load, Store

# Maps each code column to its tier column.
TIER_COLUMNS = {"territory_code": "territory_group", "agency_code": "agency_code_group"}


def code_volumes(raw: DataFrame, code: str) -> DataFrame:
    """Count distinct ``policies`` per code over all rows, including those of cancelled policies."""
    return count_keys_by_code(
        standardize(raw, POLICY_ID, code), POLICY_ID, code, "policies"
    )


def build_tier_table(raw: DataFrame, code: str) -> DataFrame:
    """Return each code's policy count, share of all policies and tier."""
    share = volume_share(standardize(raw, POLICY_ID), POLICY_ID, "policies").alias(
        "volume_share"
    )
    tiers = with_tier(code_volumes(raw, code), "policies", TIER_COLUMNS[code])
    return tiers.select(code, "policies", share, TIER_COLUMNS[code])


@dataclass(frozen=True)
class Tiers:
    """Tier lookups for all known codes, computed once and reusable on new data."""

    lookups: dict[str, Lookup]

    @classmethod
    def learn(cls, raw: DataFrame) -> "Tiers":
        """Fit tiers by ranking the codes by policy volume in the raw transactions."""
        return cls.from_volumes(raw.sparkSession, partial(code_volumes, raw))

    @classmethod
    def from_volumes(
        cls, spark: SparkSession, get_volumes: Callable[[str], DataFrame]
    ) -> "Tiers":
        """Fit tiers from the ``code_volumes`` table that ``get_volumes`` returns for each code column."""
        return cls._of(
            spark,
            lambda code: with_tier(get_volumes(code), "policies", TIER_COLUMNS[code]),
        )

    @classmethod
    def read(cls, store: Store) -> "Tiers":
        """Load the tiers saved by ``write``."""
        return cls._of(store.spark, lambda code: store.read(f"{code}_tiers"))

    @classmethod
    def _of(
        cls, spark: SparkSession, get_tier_table: Callable[[str], DataFrame]
    ) -> "Tiers":
        def build_lookup(code: str) -> tuple[str, Lookup]:
            return code, Lookup(
                get_tier_table(code).select(code, TIER_COLUMNS[code]), [code]
            )

        return cls(
            dict(
                run_concurrently(
                    spark, *(partial(build_lookup, code) for code in TIER_COLUMNS)
                )
            )
        )

    def write(self, load: Load) -> None:
        """Store the tiers as part of a load."""
        for code, lookup in self.lookups.items():
            load.replace(f"{code}_tiers", lookup.table)

    def moved_since(self, store: Store) -> bool:
        """Return whether any code's tier differs from the one last saved for it by ``write``."""
        for code, tier_column in TIER_COLUMNS.items():
            joined = (
                store.read(f"{code}_tiers")
                .toDF(code, "before")
                .join(self.lookups[code].table, code)
            )
            if not joined.filter(f"before <> {tier_column}").isEmpty():
                return True
        return False

    def same_as(self, other: "Tiers") -> bool:
        """Return whether both instances have identical code-to-tier mappings."""
        unioned_tables = (
            lookup.table.union(other.lookups[code].table)
            for code, lookup in self.lookups.items()
        )
        return all(
            df.groupBy(*df.columns).count().filter("count <> 2").isEmpty()
            for df in unioned_tables
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the tier columns to cleaned rows. Null or unknown codes get a null tier."""
        for lookup in self.lookups.values():
            df = lookup.attach(df)
        return df
