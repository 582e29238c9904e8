"""Incremental updates to stored tables, without full rebuilds.

Loads are atomic and idempotent: an interrupted load changes nothing and can be retried, and a load
with the same content as a committed one is skipped. The final tables do not depend on how the data
is split into loads or on the order in which they are applied.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    date_format,
    expr,
    isnull,
    lit,
    struct,
    timestamp_diff,
)

from policyrisk.functions.names import quoted
from policyrisk.functions.parsing import parse_date
from policyrisk.operators.copies import DuplicateDetector, drop_duplicate_rows
from policyrisk.operators.joins import KeySet, merge_join
from policyrisk.operators.sorting import sort_in_runs
from policyrisk.plans import score_log
from policyrisk.plans.preparation import prepare_distinct
from policyrisk.plans.tiers import TIER_COLUMNS, Tiers, code_volumes
from policyrisk.plans.transactions import ROW_KEY, standardize, with_row_key
from policyrisk.schema import POLICY_ID, TRANSACTION_COLUMNS, conform_to_schema
from policyrisk.sources.scratch import materialize, scratch_scope
from policyrisk.sources.store import Load, Store

HISTORY = "history"
LATEST_SCORES = "latest_scores"
PREPARED = "prepared"
APPLIED = "applied_transactions"

# Sort key for the sorted runs in the history files: the booking month as yyMM, or -1 if unknown.
BOOKING_MONTH = "booking_month"
# Sort key for the sorted runs in the applied transaction files: the policy ID, or 0 if null.
OWNER_POLICY = "owner"


def split_loads_by_time(
    rows: DataFrame, time_column: str, n_loads: int
) -> list[DataFrame]:
    """Split a backlog into consecutive intervals of equal length. ``time_column`` must be non-null."""
    epoch_seconds = timestamp_diff(
        "SECOND", lit("1970-01-01").cast("timestamp_ntz"), col(time_column)
    )
    min_seconds, max_seconds = rows.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return [rows]
    interval = (max_seconds - min_seconds) // n_loads + 1
    starts = range(min_seconds, min_seconds + n_loads * interval, interval)
    return [
        rows.filter(epoch_seconds.between(start, start + interval - 1))
        for start in starts
    ]


def compute_content_hash(rows: DataFrame) -> str:
    """Return a hash of all values that is independent of row order."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    values = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, rows.columns))
    n_rows, digest = rows.agg(
        count("*"), F.sum(expr(f"xxhash64({values})").cast("decimal(28)"))
    ).first()
    return f"{n_rows}-{int(digest or 0) % 2**96:x}"


def _apply_idempotent_load(
    store: Store, table: str, rows: DataFrame, update: Callable[[Load], object]
) -> None:
    load_id = f"{table}-{compute_content_hash(rows)}"
    with scratch_scope(store.spark):
        if not store.holds(load_id):
            with store.load(load_id) as load:
                update(load)
        store.tidy(table)


def merge_transactions(store: Store, rows: DataFrame) -> None:
    """Merge extract rows or feed messages into the history table, preserving their raw values.

    Rows are matched by row hash, so a load reads only a few narrow columns for its own booking months.
    """
    message_id_sql = (
        "message_id" if "message_id" in rows.columns else "bigint(NULL) AS message_id"
    )
    rows = conform_to_schema(rows, message_id_sql)
    first_message_id = F.min("message_id").alias("first_message_id")
    month = coalesce(
        date_format(parse_date("policy_transaction_date"), "yyMM").cast("int"), lit(-1)
    )
    precedence = struct(isnull("first_message_id"), bitwise_not("first_message_id"))

    def merge(load: Load) -> None:
        detector = DuplicateDetector(rows, TRANSACTION_COLUMNS)
        deduplicated = (
            detector.suspects(rows)
            .groupBy(*map(expr, TRANSACTION_COLUMNS))
            .agg(first_message_id)
        )
        distinct = (
            detector.alone(rows)
            .withColumnRenamed("message_id", "first_message_id")
            .unionByName(deduplicated)
        )
        keyed = with_row_key(distinct).withColumn(BOOKING_MONTH, month)
        load.merge(HISTORY, keyed, [ROW_KEY], precedence, BOOKING_MONTH)

    _apply_idempotent_load(store, HISTORY, rows, merge)


def read_history(store: Store) -> DataFrame:
    """Read each distinct transaction with its lowest message ID (null if it appeared in an extract)."""
    return store.read(HISTORY).drop(ROW_KEY, BOOKING_MONTH)


def refresh_prepared(store: Store, rows: DataFrame) -> None:
    """Incrementally update the prepared table with a batch of transactions.

    Only policies with new transactions are recomputed, using one scan of their key ranges in the applied
    transactions. Volumes are incremented for each new (policy, code) pair. The prepared table is read
    only if that changes a tier, and then only the policies with an affected code are rewritten.
    """
    rows = conform_to_schema(rows)
    update = _update_prepared if store.has_table(PREPARED) else _initialize_prepared
    _apply_idempotent_load(store, PREPARED, rows, partial(update, rows))
    store.tidy(APPLIED)


def _with_owner_policy(rows: DataFrame) -> DataFrame:
    """Deduplicate the rows and add the ``ROW_KEY`` and ``OWNER_POLICY`` columns."""
    return with_row_key(drop_duplicate_rows(rows)).withColumn(
        OWNER_POLICY, coalesce(POLICY_ID, lit(0))
    )


def _initialize_prepared(rows: DataFrame, load: Load) -> None:
    appended = load.append(
        APPLIED, sort_in_runs(_with_owner_policy(rows), OWNER_POLICY)
    )
    load.replace(
        PREPARED,
        prepare_distinct(
            appended, _store_volumes(load, partial(code_volumes, appended))
        ),
    )


def _update_prepared(rows: DataFrame, load: Load) -> None:
    store = load.store
    rows = materialize(_with_owner_policy(rows))
    existing = materialize(
        KeySet(rows, OWNER_POLICY).pick_from_sorted(store.read(APPLIED))
    )
    new_rows = rows.join(existing, ROW_KEY, "left_anti").to(rows.schema)
    appended = load.append(APPLIED, sort_in_runs(new_rows, OWNER_POLICY))
    changed_keys = KeySet(appended, OWNER_POLICY)
    if changed_keys.size == 0:
        return
    existing = changed_keys.pick(existing)

    def compute_updated_volumes(code: str) -> DataFrame:
        existing_pairs, pairs = (
            standardize(df, POLICY_ID, code).distinct() for df in (existing, appended)
        )
        new_pairs = merge_join(
            pairs.dropna(), existing_pairs, [POLICY_ID, code], "left_anti"
        )
        counts = store.read(f"{code}_volumes").unionByName(
            new_pairs.selectExpr(code, "1 AS policies")
        )
        return counts.groupBy(code).agg(F.sum("policies").alias("policies"))

    tiers = _store_volumes(load, compute_updated_volumes)
    keys_to_replace = existing.select(OWNER_POLICY).distinct().toDF(POLICY_ID)
    rebuilt = prepare_distinct(existing.unionByName(appended), tiers)
    if tiers.moved_since(store):
        prepared = store.read(PREPARED)
        stale = _find_policies_with_stale_tiers(prepared, tiers)
        stale_keys = KeySet(
            merge_join(
                stale, changed_keys.table.toDF(POLICY_ID), POLICY_ID, "left_anti"
            ),
            POLICY_ID,
        )
        keys_to_replace = keys_to_replace.union(stale_keys.table)
        rebuilt = rebuilt.unionByName(
            tiers.attach(stale_keys.pick(prepared).drop(*TIER_COLUMNS.values()))
        )
    load.replace_keys(PREPARED, keys_to_replace, rebuilt)


def _store_volumes(load: Load, compute_volumes: Callable[[str], DataFrame]) -> Tiers:
    def write_volumes(code: str) -> DataFrame:
        return load.replace(f"{code}_volumes", compute_volumes(code))

    tiers = Tiers.from_volumes(load.store.spark, write_volumes)
    tiers.write(load)
    return tiers


def _find_policies_with_stale_tiers(prepared: DataFrame, tiers: Tiers) -> DataFrame:
    """Return the policies with a prepared row whose stored tiers differ from its codes' current tiers."""
    tier_struct = struct(*TIER_COLUMNS.values())
    rows = tiers.attach(
        prepared.select(POLICY_ID, *TIER_COLUMNS, tier_struct.alias("stored"))
    )
    return rows.filter(col("stored") != tier_struct).select(POLICY_ID).distinct()


def upsert_latest_scores(store: Store, scores: DataFrame) -> None:
    """Upsert logged scores, keeping the latest valid score per policy and model."""
    latest = score_log.get_latest_scores(scores)
    keys = [POLICY_ID, "model_name"]
    recency = struct(*score_log.RECENCY_COLUMNS)
    _apply_idempotent_load(
        store,
        LATEST_SCORES,
        scores,
        lambda load: load.merge(LATEST_SCORES, latest, keys, recency),
    )


def read_latest_scores(store: Store) -> DataFrame:
    """Read the latest scores with their scoring dates."""
    return store.read(LATEST_SCORES).selectExpr(
        POLICY_ID,
        "model_name",
        "score_id",
        "model_version",
        "date(scored_at) AS scored_on",
        "probability",
    )
