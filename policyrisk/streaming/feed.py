"""Streaming jobs over the transaction feed.

Each ``start_*`` function takes the feed as a streaming DataFrame and a dedicated output directory. With a
``trigger_interval`` such as ``"5 minutes"``, the job keeps running; otherwise it stops once caught up.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from policyrisk import rules
from policyrisk.operators.joins import KeySet
from policyrisk.plans import history
from policyrisk.plans.models import TREES, RiskModels
from policyrisk.plans.preparation import with_row_features
from policyrisk.plans.training import TrainingSet
from policyrisk.plans.transactions import (
    ROW_KEY,
    has_opening_type,
    has_real_term,
    standardize,
    with_row_key,
)
from policyrisk.schema import (
    EVENT_DATES,
    POLICY_ID,
    REQUIRED_COLUMNS,
    conform_to_schema,
)
from policyrisk.sources.scratch import materialize
from policyrisk.sources.store import Load, Store
from policyrisk.streaming.runtime import (
    append_to_files,
    apply_to_store,
    deduplicate_stream,
)

CLEANED = "cleaned"
ALERTS = "alerts"
SCORES = "scores"
POLICY_FLAGS = "policy_flags"
KNOWN_FACTS = "known_facts"
DAILY_ACTIVITY = "daily_activity"

ALERT_DAYS = 7
LATE_DAYS = 7


def start_cleaning(
    feed: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and standardize transactions, appending them to ``<output_dir>/cleaned``.

    The state store holds a 16-byte hash of each transaction instead of the full row.
    """
    cleaned_df = standardize(
        deduplicate_stream(with_row_key(conform_to_schema(feed)), [ROW_KEY]).drop(
            ROW_KEY
        )
    )
    return append_to_files(cleaned_df, output_dir, CLEANED, trigger_interval)


def start_policy_flags(
    feed: DataFrame,
    historical_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the flags of every policy in the feed, combining streamed and historical transactions.

    ``historical_df`` is aggregated on the first run only. The state store holds one row of facts per
    policy in the feed, and each micro-batch upserts only the policies it contains.
    """
    store = Store(feed.sparkSession, output_dir)
    if not store.has_table(KNOWN_FACTS):
        store.publish(KNOWN_FACTS, history.compute_policy_facts(historical_df))

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        batch_df = materialize(batch_df)
        historical_facts = KeySet(batch_df, POLICY_ID).pick(
            load.store.read(KNOWN_FACTS)
        )
        facts = history.aggregate_facts(
            batch_df.unionByName(historical_facts), POLICY_ID
        )
        flags = facts.select(
            POLICY_ID, *rules.FLAGS, "cancelled_at_start", "first_loss_date"
        )
        load.upsert(POLICY_FLAGS, flags, [POLICY_ID])

    return apply_to_store(
        history.compute_policy_facts(feed),
        output_dir,
        upsert_batch,
        trigger_interval,
        upserted=POLICY_FLAGS,
    )


def start_alerts(
    feed: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append an alert to ``<output_dir>/alerts`` when a loss follows an endorsement within a week.

    Each new loss date is exploded into its eight candidate endorsement dates. The resulting equi-join on
    policy and date avoids skew from fleet policies and a per-policy cross join of losses and endorsements.
    """
    transactions = feed.filter(isnotnull(POLICY_ID))

    def get_distinct_dates(column: str, alias: str) -> DataFrame:
        dates = (
            standardize(transactions, POLICY_ID, column).toDF(POLICY_ID, alias).dropna()
        )
        return deduplicate_stream(dates, dates.columns)

    losses = (
        get_distinct_dates("claim_date_of_loss", "loss_date")
        .withColumn("days_between", explode(sequence(lit(0), lit(ALERT_DAYS))))
        .withColumn("endorsement_date", date_sub("loss_date", "days_between"))
    )
    endorsements = get_distinct_dates("effective_date_endorsement", "endorsement_date")
    alerts = endorsements.join(losses, [POLICY_ID, "endorsement_date"])
    return append_to_files(alerts, output_dir, ALERTS, trigger_interval)


def start_daily_activity(
    feed: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain message counts by arrival date and agency, deduplicating on message ID."""
    columns = [
        "message_id",
        "date(received_at) AS received_on",
        "agency_code",
        "transaction_type",
    ]
    messages = deduplicate_stream(
        standardize(feed, *columns, *EVENT_DATES), ["message_id"]
    )
    transaction_type = col("transaction_type")
    key_columns = ["received_on", "agency_code"]
    counts = messages.groupBy(*key_columns).agg(
        count("*").alias("messages"),
        count_if(has_opening_type()).alias("openings"),
        count_if(transaction_type == "endorsement").alias("endorsements"),
        count_if(transaction_type == "claim").alias("claims"),
        count_if(transaction_type == "cancel").alias("cancels"),
        count_if(datediff("received_on", "policy_transaction_date") > LATE_DAYS).alias(
            "late"
        ),
    )

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        load.upsert(DAILY_ACTIVITY, batch_df, key_columns)

    return apply_to_store(
        counts, output_dir, upsert_batch, trigger_interval, upserted=DAILY_ACTIVITY
    )


def load_or_fit_endorsement_model(historical_df: DataFrame, path: str) -> RiskModels:
    """Load the model at ``path``. If it does not exist, fit it on ``historical_df`` and save it first."""
    spark = historical_df.sparkSession
    if not Store(spark, path).has_table(TREES):
        TrainingSet.of(historical_df, rules.ENDORSEMENT_MODEL).fit().save(spark, path)
    return RiskModels.load(spark, path)


def start_scoring(
    feed: DataFrame,
    models: RiskModels,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each new business message using only row-level features, appending to ``<output_dir>/scores``."""
    messages = standardize(feed, "message_id", *REQUIRED_COLUMNS)
    new_business_df = messages.filter(
        (col("transaction_type") == "new business") & has_real_term()
    )
    policies = with_row_features(
        deduplicate_stream(new_business_df, ["message_id"]), models.tiers
    ).withColumn("has_garaging_address_2", when(isnotnull("garaging_address_2"), 1))
    return append_to_files(
        models.score(policies, "message_id", POLICY_ID),
        output_dir,
        SCORES,
        trigger_interval,
    )
