"""Data quality audits for issues that cleaning removes or masks, or that would mislead the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from policyrisk import rules
from policyrisk.functions.parsing import has_invalid_date
from policyrisk.functions.values import flag
from policyrisk.operators.copies import DuplicateDetector
from policyrisk.operators.joins import merge_join
from policyrisk.operators.profiling import unpivot_columns, frequent_values
from policyrisk.plans import history, matrices
from policyrisk.plans.preparation import get_opening_rows
from policyrisk.plans.transactions import (
    SEGMENTS,
    has_opening_type,
    opens_term,
    standardize,
    with_segments,
)
from policyrisk.schema import (
    DATE_COLUMNS,
    EVENT_DATES,
    POLICY_ID,
    TRANSACTION_COLUMNS,
    conform_to_schema,
)
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe

DATE_RULES = {
    "invalid_date": "has_invalid_date",
    "empty_term": "policy_end_date <= policy_start_date",
    "loss_before_start": "claim_date_of_loss < policy_start_date",
    "loss_after_end": "claim_date_of_loss > policy_end_date",
    "endorsement_before_start": "effective_date_endorsement < policy_start_date",
    "endorsement_after_end": "effective_date_endorsement > policy_end_date",
}

DRIFT_COLUMNS = (
    "rating_program",
    "payplan_description",
    "signing_method",
    "policy_coverages_desc",
    "agency_type",
    "term_length",
    *SEGMENTS,
)


def _count_distinct_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate and then standardize the rows, recording each row's input count in ``copies``."""
    grouped = conform_to_schema(raw).groupBy(*map(expr, TRANSACTION_COLUMNS))
    return standardize(grouped.agg(count("*").alias("copies")))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return duplicate counts for policies that have exact or near duplicates.

    Cleaning drops exact duplicates. Near duplicates become identical after cleaning but are kept.
    """
    cleaned = standardize(conform_to_schema(raw).withColumn("as_stored", struct("*")))
    hashed = cleaned.select(
        POLICY_ID, xxhash64(*TRANSACTION_COLUMNS).alias("content"), "as_stored"
    )
    hashes = materialize(hashed.drop("as_stored"))
    # A row that is still unique after cleaning has no exact or near duplicates, so it is only counted.
    detector = DuplicateDetector(hashes, ["content"])
    candidates = _count_distinct_rows(detector.suspects(hashed).select("as_stored.*"))
    return (
        candidates.groupBy(
            *(expr(name) for name in candidates.columns if name != "copies")
        )
        .agg(F.sum("copies").alias("copies"), count("*").alias("spellings"))
        .select(POLICY_ID, "copies", "spellings")
        .union(detector.alone(hashes).selectExpr(POLICY_ID, "1L", "1L"))
        .groupBy(POLICY_ID)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum("spellings").alias("distinct_rows"),
            count("*").alias("cleaned_rows"),
        )
        .withColumn("exact_copies", col("raw_rows") - col("distinct_rows"))
        .withColumn("near_copies", col("distinct_rows") - col("cleaned_rows"))
        .filter("raw_rows > cleaned_rows")
    )


def date_anomalies(raw: DataFrame) -> DataFrame:
    """Count the distinct rows that violate each of ``DATE_RULES``, per policy."""
    deduplicated = (
        conform_to_schema(raw)
        .distinct()
        .withColumn("has_invalid_date", has_invalid_date(DATE_COLUMNS))
    )
    violations = array(
        *(when(expr(condition), name) for name, condition in DATE_RULES.items())
    )
    return (
        standardize(deduplicated, POLICY_ID, "has_invalid_date", *EVENT_DATES)
        # Spark pushes this filter below the shuffle, so only violating rows are deduplicated.
        .filter(" OR ".join(DATE_RULES.values()))
        .select(POLICY_ID, explode(array_compact(violations)).alias("rule_name"))
        .groupBy(POLICY_ID, "rule_name")
        .agg(count("*").alias("n_rows"))
    )


def filter_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows and policies left after each filter between the extract and the prepared table."""
    not_cancelled = ~F.max(history.is_start_day_cancellation())
    steps = {
        "raw": F.sum("copies"),
        "deduplicated": count("*"),
        "not_cancelled_at_start": when(not_cancelled, count("*")),
        "opening_type": when(not_cancelled, count_if(has_opening_type())),
        "real_term": when(not_cancelled, count_if(opens_term())),
    }
    policies = (
        _count_distinct_rows(raw)
        .groupBy(POLICY_ID)
        .agg(*(n.alias(step) for step, n in steps.items()))
    )
    totals = (
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step_name"),
            coalesce(F.sum(step), lit(0)).alias("n_rows"),
            count_if(col(step) > 0).alias("n_policies"),
        )
        for step_no, step in enumerate(steps, start=1)
    )
    return policies.agg(array(*totals).alias("steps")).select(inline("steps"))


def dominant_keys(raw: DataFrame, min_support: float) -> DataFrame:
    """Find policy IDs and garaging addresses that occur in at least a ``min_support`` fraction of rows."""
    key_cols = [POLICY_ID, "garaging_address"]
    hot_keys = frequent_values(standardize(raw, *key_cols), key_cols, min_support)
    return hot_keys.toDF("key_kind", "key_value", "approx_rows")


def label_leaks(policies: DataFrame, min_policies: int = 20) -> DataFrame:
    """Check each claim model feature for target leakage and report its correlation with the label.

    A feature is ``suspect`` if it is nonzero for at least ``min_policies`` policies, all of which have
    an early claim. Indicators are aggregated only where they are 1, and the statistics are then
    adjusted for the implicit zeros.
    """
    model = rules.CLAIM_MODEL
    matrix = materialize(
        matrices.CLAIMS_MATRIX.sparse(policies).withColumnRenamed(model.label, "label")
    )
    numeric_sql = ", ".join(
        f"('{c}' AS feature, {c} AS x)"
        for c in rules.NUMERIC_COLUMNS
        if c in model.inputs
    )
    features_sql = f"concat(array({numeric_sql}), transform(indicators, name -> (name AS feature, 1L AS x)))"
    overall_stats = matrix.agg(
        struct(count("*").alias("n"), avg("label").alias("rate"))
    ).scalar()
    x, label = col("x"), col("label")
    feature_stats = (
        matrix.selectExpr("label", f"inline({features_sql})")
        .groupBy("feature")
        .agg(
            count_if(x != 0).alias("nonzero_policies"),
            count_if((x != 0) & (label == 1)).alias("nonzero_positives"),
            count("*").alias("n"),
            avg(x).alias("mean"),
            avg(label).alias("rate"),
            var_pop(x).alias("variance"),
            covar_pop(x, label).alias("covariance"),
        )
        .withColumn("overall", overall_stats)
    )
    density = col("n") / col("overall.n")
    mean = col("mean")
    base_rate = col("overall.rate")
    variance = density * (col("variance") + mean**2 * (1 - density))
    covariance = density * (col("covariance") + mean * (col("rate") - base_rate))
    n_nonzero = col("nonzero_policies")
    return feature_stats.select(
        "feature",
        "nonzero_policies",
        "nonzero_positives",
        try_divide(covariance, sqrt(variance * base_rate * (1 - base_rate))).alias(
            "correlation"
        ),
        ((n_nonzero >= min_policies) & (n_nonzero == col("nonzero_positives"))).alias(
            "suspect"
        ),
    )


def feature_drift(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each of ``DRIFT_COLUMNS`` over the opening rows.

    Given a level's smoothed counts a and b, and their totals A and B, the PSI is the sum of
    (a/A - b/B) ln(a/b). The totals drop out of the logarithm because both distributions sum to 1,
    so one aggregation per column is enough regardless of cardinality.
    """
    old, new = (
        with_segments(get_opening_rows(raw)).select(
            *DRIFT_COLUMNS, lit(is_new).alias("is_new")
        )
        for raw, is_new in ((existing, False), (incoming, True))
    )
    level_counts = (
        unpivot_columns(old.unionByName(new), DRIFT_COLUMNS, keep=["is_new"])
        .groupBy("column_name", "value")
        .agg(count_if("is_new").alias("new"), count_if(~col("is_new")).alias("old"))
    )
    column_names = create_small_dataframe(
        existing.sparkSession, [(c,) for c in DRIFT_COLUMNS], "column_name string"
    )
    a, b = col("new") + 0.5, col("old") + 0.5
    psi = F.sum(a * log(a / b)) / F.sum(a) - F.sum(b * log(a / b)) / F.sum(b)
    return (
        level_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count("old").alias("n_levels"),
            count_if(col("old") == 0).alias("new_levels"),
            greatest(psi, lit(0.0)).alias("psi"),
        )
    )


def late_label_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the flags of existing policies that change once late-arriving transactions are included."""
    old_facts = history.compute_policy_facts(existing).selectExpr(
        POLICY_ID, "struct(*) AS old"
    )
    late_facts = history.compute_policy_facts(incoming)
    merge_funcs = {"min": least, "max": greatest}
    changes = (
        struct(
            lit(name).alias("flag_name"),
            col(f"old.{name}").alias("old_value"),
            flag(
                merge_funcs[history.FACT_AGGREGATIONS[fact]](f"old.{fact}", fact)
                <= threshold
            ).alias("new_value"),
        )
        for name, (fact, threshold) in history.FLAG_THRESHOLDS.items()
    )
    flags = merge_join(old_facts, late_facts, POLICY_ID).select(
        POLICY_ID, inline(array(*changes))
    )
    return flags.filter("old_value <> new_value")
