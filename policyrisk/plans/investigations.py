"""Investigation queries: activity shortly before a loss, and policies linked by shared addresses.

Rows are aggregated by date before any window function runs, so window partition size is bounded
by the number of distinct dates, regardless of how many transactions a policy has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from policyrisk import rules
from policyrisk.operators import cleaning
from policyrisk.operators.components import connected_components
from policyrisk.operators.joins import merge_join, salted_join
from policyrisk.plans import history
from policyrisk.plans.transactions import has_opening_type, relabel_claims, standardize
from policyrisk.schema import EVENT_DATES, POLICY_ID, TRANSACTION_TYPES
from policyrisk.sources.scratch import materialize

TERM_KEY = [POLICY_ID, "policy_start_date"]
RECENT_DAYS = 14
ENDORSED_COLUMNS = (
    "garaging_address",
    "territory_code",
    "agency_code",
    "policy_coverages_desc",
    "policy_vehicles",
)


def compute_term_flags(raw: DataFrame) -> DataFrame:
    """Compute each term's event flags and the number of prior terms with an early claim."""
    terms = history.aggregate_facts(history.compute_row_facts(raw), *TERM_KEY).dropna(
        subset=TERM_KEY
    )
    policy_window = Window.partitionBy(POLICY_ID).orderBy("policy_start_date")
    prior_early_claims = F.sum(rules.EARLY_CLAIM).over(policy_window) - col(
        rules.EARLY_CLAIM
    )
    return terms.select(
        *TERM_KEY,
        row_number().over(policy_window).alias("term_no"),
        *rules.FLAGS,
        prior_early_claims.cast("int").alias("earlier_early_claims"),
    )


def find_last_endorsement_before_loss(raw: DataFrame) -> DataFrame:
    """Return each policy's latest endorsement date and endorsement date counts as of each loss date."""
    events = standardize(
        raw, POLICY_ID, "effective_date_endorsement", "claim_date_of_loss"
    ).selectExpr(
        POLICY_ID,
        "stack(2, effective_date_endorsement, false, claim_date_of_loss, true) AS (day, loss)",
    )
    daily_events = (
        events.dropna()
        .groupBy(POLICY_ID, "day")
        .agg(
            F.max("loss").alias("loss"),
            when(~F.min("loss"), col("day")).alias("endorsed"),
        )
    )
    cumulative_window = Window.partitionBy(POLICY_ID).orderBy(unix_date("day"))
    lookback_window = cumulative_window.rangeBetween(-RECENT_DAYS, 0)
    last_endorsement = F.max("endorsed").over(cumulative_window)
    daily_stats = daily_events.select(
        POLICY_ID,
        col("day").alias("claim_date_of_loss"),
        last_endorsement.alias("last_endorsement_date"),
        datediff("day", last_endorsement).alias("days_since"),
        count("endorsed")
        .over(cumulative_window)
        .cast("int")
        .alias("endorsements_before"),
        count("endorsed")
        .over(lookback_window)
        .cast("int")
        .alias(f"endorsements_last_{RECENT_DAYS}"),
        "loss",
    )
    return daily_stats.filter("loss").drop("loss")


def find_coverage_increases_before_early_claim(raw: DataFrame) -> DataFrame:
    """Find terms in which an endorsement added coverages and an early loss followed.

    Numeric nulls are not imputed, so an unknown count is not mistaken for a low one.
    """
    rows = raw.selectExpr(
        POLICY_ID, "transaction_type", "policy_coverages_count AS n", *EVENT_DATES
    )
    rows = relabel_claims(
        cleaning.lowercase_strings(cleaning.parse_dates(rows, EVENT_DATES))
    )
    events = rows.withColumn("opens", has_opening_type()).selectExpr(
        *TERM_KEY,
        """stack(2, effective_date_endorsement, IF(opens, n, NULL), n, false,
                    claim_date_of_loss, NULL, NULL, true) AS (day, opened, endorsed, loss)""",
    )
    daily_events = (
        events.groupBy(*TERM_KEY, "day")
        .agg(
            F.min("opened").alias("opened"),
            *(F.max(c).alias(c) for c in ("endorsed", "loss")),
        )
        .dropna(subset=TERM_KEY)
    )
    term_window = Window.partitionBy(*TERM_KEY)
    event_date = col("day")
    is_coverage_increase = col("endorsed") > col("opening_coverages")
    is_early = datediff(event_date, "policy_start_date") <= rules.EARLY_CLAIM_DAYS
    return (
        daily_events.withColumn("opening_coverages", F.min("opened").over(term_window))
        .withColumn(
            "raised_on", F.min(when(is_coverage_increase, event_date)).over(term_window)
        )
        .filter(col("loss") & (event_date >= col("raised_on")) & is_early)
        .groupBy(*TERM_KEY, "opening_coverages", "raised_on")
        .agg(F.min(event_date).alias("loss_date"))
        .withColumn("days_between", datediff("loss_date", "raised_on"))
    )


def find_endorsement_changes(raw: DataFrame) -> DataFrame:
    """Return the old and new values of changed ``ENDORSED_COLUMNS`` per term and endorsement date.

    A term has one snapshot for its opening rows, then one per endorsement date. Each uses the most
    recently booked non-null value, breaking ties by the smallest; snapshots without a value are
    skipped. Numeric nulls are not imputed, so an unknown value is not mistaken for a change.
    """
    rows = raw.select(POLICY_ID, "transaction_type", *EVENT_DATES, *ENDORSED_COLUMNS)
    rows = relabel_claims(
        cleaning.lowercase_strings(cleaning.parse_dates(rows, EVENT_DATES))
    )
    effective_date = col("effective_date_endorsement")
    stack_args = (
        f"'{name}', {'0' if TRANSACTION_TYPES[name] == 'string' else name}, string({name})"
        for name in ENDORSED_COLUMNS
    )
    recency_key = coalesce(-unix_date("policy_transaction_date"), lit(2**31 - 1))
    snapshots = (
        rows.dropna(subset=TERM_KEY)
        .filter(effective_date.isNotNull() | has_opening_type())
        .selectExpr(
            "*",
            f"stack({len(ENDORSED_COLUMNS)}, {', '.join(stack_args)}) AS (column_name, number, text)",
        )
        .filter("text IS NOT NULL")
        .groupBy(*TERM_KEY, effective_date, "column_name")
        .agg(F.min(struct(recency_key, "number", "text"))["text"].alias("new_value"))
    )
    snapshot_window = Window.partitionBy(*TERM_KEY, "column_name").orderBy(
        effective_date.asc_nulls_first()
    )
    old_value = lag("new_value").over(snapshot_window)
    is_early = (
        datediff(effective_date, "policy_start_date") <= rules.EARLY_ENDORSEMENT_DAYS
    )
    changes = snapshots.select(
        *TERM_KEY,
        effective_date,
        "column_name",
        old_value.alias("old_value"),
        "new_value",
    )
    return changes.filter("old_value <> new_value").withColumn("is_early", is_early)


def group_by_shared_address(raw: DataFrame) -> DataFrame:
    """Group policies into connected components linked by shared garaging addresses."""
    raw = raw.filter(isnotnull(POLICY_ID))
    components = connected_components(_build_address_edges(raw)).withColumnRenamed(
        "node", POLICY_ID
    )
    component = coalesce("component", POLICY_ID).alias("component")
    members = merge_join(
        history.compute_policy_facts(raw), components, POLICY_ID, "left"
    )
    members = materialize(members.select(POLICY_ID, rules.EARLY_CLAIM, component))
    groups = members.groupBy("component").agg(
        F.min(POLICY_ID).alias("group_id"),
        count("*").alias("group_size"),
        F.sum(rules.EARLY_CLAIM).alias("group_early_claims"),
    )
    return salted_join(members, groups, ["component"]).drop(
        "component", rules.EARLY_CLAIM
    )


def _build_address_edges(raw: DataFrame) -> DataFrame:
    """Link each policy to the lowest policy ID at each of its shared addresses, avoiding all-pairs edges."""
    rows = standardize(raw, POLICY_ID, "trim(garaging_address) AS address")
    policy_addresses = materialize(
        rows.filter(~col("address").isin(*rules.PLACEHOLDER_ADDRESSES)).distinct()
    )
    address_stats = policy_addresses.groupBy("address").agg(
        F.min(POLICY_ID).alias("b"), count("*").alias("policies")
    )
    edges = salted_join(
        policy_addresses, address_stats.filter("policies > 1"), ["address"]
    )
    return edges.select(col(POLICY_ID).alias("a"), "b")
