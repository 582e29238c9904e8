"""Model evaluation: holdout metrics, backtests, feature ablation and a logistic regression baseline."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    stddev,
    struct,
    when,
)

from policyrisk import rules
from policyrisk.ml import prediction
from policyrisk.ml.boosting import FitSpec, Settings, fit_boosted_trees
from policyrisk.operators.encoding import FEATURES
from policyrisk.operators.joins import merge_join
from policyrisk.operators.metrics import classifier_metrics, negative_log_likelihood
from policyrisk.plans import history
from policyrisk.plans.preparation import (
    filter_booked_as_of,
    aggregate_by_policy,
    join_policies,
    build_policy_features,
    with_row_features,
)
from policyrisk.plans.tiers import Tiers
from policyrisk.plans.training import (
    TrainingSet,
    fit_encoding,
    drop_unused_features,
    training_label,
)
from policyrisk.plans.transactions import opens_term, standardize
from policyrisk.schema import POLICY_ID, REQUIRED_COLUMNS
from policyrisk.session import run_concurrently
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe


def holdout_evaluation(raw: DataFrame, params: Settings = Settings()) -> DataFrame:
    """Compute each model's confusion counts, accuracy and AUC on the holdout set.

    The claim model uses features from after the policy's start, so look-ahead bias inflates its
    metrics. It is therefore also fitted without them, as ``claim_no_history``. If there are no
    policies, each model still gets a row with zero counts.
    """
    data = TrainingSet.of(raw, *rules.MODELS, rules.CLAIM_MODEL_AT_START)
    ensembles = data.fit(params).ensembles
    probabilities = {
        model: prediction.probability(ensembles[model.name]) for model in data.models
    }
    scored = _unpivot_model_scores(data.policies.filter("is_holdout"), probabilities)
    n_train = data.policies.agg(count_if(~col("is_holdout"))).scalar()
    model_names = create_small_dataframe(
        raw.sparkSession, [(model.name,) for model in data.models], "model_name string"
    )
    confusion_cols = ["true_pos", "false_pos", "false_neg", "true_neg"]
    return (
        model_names.join(
            classifier_metrics(scored, ["model_name"], rules.DECISION_THRESHOLD),
            "model_name",
            "left",
        )
        .fillna(0, ["n", *confusion_cols])
        .withColumns({"n_train": n_train, "n_holdout": col("n")})
        .select(
            "model_name", "n_train", "n_holdout", *confusion_cols, "accuracy", "auc"
        )
    )


def out_of_time_backtest(raw: DataFrame, params: Settings = Settings()) -> DataFrame:
    """Compute the AUC for each start year after the first, training on all earlier years.

    Both models use only features known when a policy starts. The AUC is null unless the training
    years and the test year each contain both classes.
    """
    models = (
        rules.CLAIM_MODEL.excluding(*rules.LOOKAHEAD_COLUMNS, name="claim"),
        rules.ENDORSEMENT_MODEL,
    )
    start_years = history.compute_policy_facts(raw).select(
        POLICY_ID, F.year("first_start_date").alias("start_year")
    )
    policies = materialize(
        merge_join(
            drop_unused_features(build_policy_features(raw), models),
            start_years.dropna(),
            POLICY_ID,
        )
    )
    encoding = fit_encoding(policies, models)
    train_stats = _summarize_prior_years(policies, models)
    policies = encoding.encode(policies)

    year = col("start_year")
    test_years = sorted({start_year for _, start_year, _, _ in train_stats})
    fit_specs = {
        (m, y): FitSpec(when(year < y, col(m.label)), m.inputs, params)
        for m in models
        for y in test_years
    }
    ensembles = dict(
        zip(fit_specs, fit_boosted_trees(policies, encoding, list(fit_specs.values())))
    )
    probabilities = {
        m: prediction.staged_probabilities(
            {y: ensembles[m, y] for y in test_years}, year, [params.n_estimators]
        )[0]
        for m in models
    }
    scored = _unpivot_model_scores(
        policies.filter(year.isin(test_years)), probabilities, "start_year"
    )

    group_cols = ["model_name", "start_year"]
    schema = "model_name string, start_year int, n_train bigint, train_positives bigint"
    return (
        classifier_metrics(scored, group_cols, rules.DECISION_THRESHOLD)
        .join(create_small_dataframe(raw.sparkSession, train_stats, schema), group_cols)
        .selectExpr(
            *group_cols,
            "n_train",
            "n AS n_test",
            "positives AS test_positives",
            "IF(train_positives IN (0, n_train), NULL, auc) AS auc",
        )
    )


def point_in_time_backtest(
    raw: DataFrame, as_of_dates: Sequence[date], params: Settings = Settings()
) -> DataFrame:
    """Fit the models as of each date and evaluate them on the policies sold after it.

    Unlike in ``out_of_time_backtest``, nothing booked after the date leaks into training through late
    labels, tiers or category levels. Each test policy is scored using only the opening rows from its
    first booking date, and evaluated against the label derived from its full history.
    """
    models = (
        rules.CLAIM_MODEL.excluding(*rules.LOOKAHEAD_COLUMNS, name="claim"),
        rules.ENDORSEMENT_MODEL,
    )
    label_cols = [model.label for model in models]
    opening_rows = standardize(raw, *REQUIRED_COLUMNS).filter(opens_term())
    sales = opening_rows.groupBy(POLICY_ID).agg(
        F.min("policy_transaction_date").alias("sold_on")
    )
    sales = merge_join(
        sales,
        history.get_reported_policies(raw).select(POLICY_ID, *label_cols),
        POLICY_ID,
    )
    sale_rows = join_policies(opening_rows, sales, raw).filter(
        "policy_transaction_date = sold_on"
    )
    has_address_2 = when(isnotnull("garaging_address_2"), 1)
    sale_rows = materialize(
        sale_rows.withColumn("has_garaging_address_2", has_address_2)
    )

    def fit_and_score(as_of: date) -> DataFrame:
        snapshot = filter_booked_as_of(raw, as_of)
        tiers = Tiers.learn(snapshot)
        data = TrainingSet(
            build_policy_features(snapshot, tiers), tiers, models, eligible=lit(False)
        )
        ensembles = data.fit(params).ensembles
        test_policies = aggregate_by_policy(
            with_row_features(sale_rows.filter(col("sold_on") > as_of), tiers)
        )
        probabilities = {
            model: prediction.probability(ensembles[model.name]) for model in models
        }
        scored = _unpivot_model_scores(
            data.encoding.encode(test_policies), probabilities
        )
        return scored.withColumns(
            {"as_of": lit(as_of), "n_train": lit(data.policies.count()).cast("long")}
        )

    scored_dfs = run_concurrently(
        raw.sparkSession,
        *(partial(fit_and_score, as_of) for as_of in sorted(set(as_of_dates))),
    )
    group_cols = ["as_of", "model_name", "n_train"]
    metrics = classifier_metrics(
        reduce(DataFrame.union, scored_dfs), group_cols, rules.DECISION_THRESHOLD
    )
    return metrics.selectExpr(
        *group_cols, "n AS n_test", "positives AS test_positives", "auc", "log_loss"
    )


def _summarize_prior_years(
    policies: DataFrame, models: Sequence[rules.ModelSpec]
) -> list[tuple]:
    """Count the policies and positives in all earlier years, per model and start year after the first."""
    positives = (F.sum(model.label).alias(model.name) for model in models)
    years = sorted(
        policies.groupBy("start_year").agg(count("*").alias("n"), *positives).collect()
    )
    return [
        (
            model.name,
            test_year.start_year,
            sum(y.n for y in years[:i]),
            sum(y[model.name] for y in years[:i]),
        )
        for model in models
        for i, test_year in enumerate(years[1:], start=1)
    ]


def _unpivot_model_scores(
    policies: DataFrame, probabilities: dict[rules.ModelSpec, Column], *id_cols: str
) -> DataFrame:
    scores = (
        struct(
            lit(model.name).alias("model_name"),
            probability.alias("probability"),
            col(model.label).alias("label"),
        )
        for model, probability in probabilities.items()
    )
    return policies.select(*id_cols, inline(array(*scores)))


def boosting_curve(
    raw: DataFrame,
    model: rules.ModelSpec = rules.ENDORSEMENT_MODEL,
    params: Settings = Settings(n_estimators=300),
    eval_interval: int = 10,
) -> DataFrame:
    """Compute training and holdout log loss every ``eval_interval`` trees.

    ``is_best`` marks the early stopping point, where the holdout loss is lowest.
    """
    data = TrainingSet.of(raw, model)
    ensemble = data.fit(params).ensembles[model.name]
    stages = range(eval_interval, params.n_estimators + 1, eval_interval)
    probabilities = prediction.staged_probabilities({0: ensemble}, lit(0), stages)

    is_holdout = col("is_holdout")
    loss = _log_loss(col("col"), model)
    curve = (
        data.policies.select("is_holdout", model.label, posexplode(probabilities))
        .groupBy(((col("pos") + 1) * eval_interval).alias("n_trees"))
        .agg(
            count_if(~is_holdout).alias("n_train"),
            count_if(is_holdout).alias("n_holdout"),
            avg(when(~is_holdout, loss)).alias("train_log_loss"),
            avg(when(is_holdout, loss)).alias("holdout_log_loss"),
        )
    )
    curve = materialize(curve)
    best_n_trees = curve.agg(
        F.min(struct("holdout_log_loss", "n_trees"))["n_trees"]
    ).scalar()
    return curve.withColumn("is_best", col("n_trees") == best_n_trees)


def column_ablation(
    raw: DataFrame,
    model: rules.ModelSpec = rules.CLAIM_MODEL_AT_START,
    params: Settings = Settings(),
) -> DataFrame:
    """Compute drop-column importance: the rise in holdout log loss when refitting without each input.

    Unlike split gain, this gives no credit to a column that is redundant or only fits noise. All
    variants train in shared passes over the policies, and a variant needs no extra computation until
    the full model first splits on its dropped column.
    """
    data = TrainingSet.of(raw, model)
    feature_sets = [
        model.inputs,
        *(rules.exclude_names(model.inputs, name) for name in model.inputs),
    ]
    label = training_label(model)
    fit_specs = [FitSpec(label, inputs, params) for inputs in feature_sets]
    full_loss, *ablated_losses = (
        _log_loss(prediction.probability(ensemble), model)
        for ensemble in fit_boosted_trees(
            data.policies, data.encoding, fit_specs, variants=True
        )
    )
    losses = (
        data.policies.filter("is_holdout")
        .select(full_loss, *ablated_losses)
        .toDF("full", *model.inputs)
    )
    loss_increase = col("loss") - col("full")
    return (
        losses.unpivot("full", list(model.inputs), "column_name", "loss")
        .groupBy("column_name")
        .agg(
            avg("loss").alias("holdout_log_loss"),
            avg(loss_increase).alias("loss_increase"),
            (stddev(loss_increase) / sqrt(count("*"))).alias("standard_error"),
        )
    )


def _log_loss(probability: Column, model: rules.ModelSpec) -> Column:
    return negative_log_likelihood(F.abs(1 - col(model.label) - probability))


def logistic_baseline(raw: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Predict each policy's early-claim probability by logistic regression on features known at its start.

    The fit minimises the mean log loss over all policies plus ``l2_penalty`` times the sum of squared
    weights of the standardised features.
    """
    model = rules.CLAIM_MODEL_AT_START
    policies = materialize(drop_unused_features(build_policy_features(raw), [model]))
    if policies.select(model.label).distinct().count() < 2:
        return policies.selectExpr(
            POLICY_ID, model.label, f"double({model.label}) AS probability"
        )
    vectors = (
        fit_encoding(policies, [model])
        .assemble(policies)
        .select(POLICY_ID, model.label, FEATURES)
    )
    estimator = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=model.label,
        regParam=2 * l2_penalty,
        tol=1e-14,
        maxIter=1000,
    )
    scored = estimator.fit(vectors).transform(vectors)
    return scored.select(
        POLICY_ID, model.label, vector_to_array("probability")[1].alias("probability")
    )
