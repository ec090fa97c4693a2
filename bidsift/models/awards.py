"""Three models trained on the award fact table. Each returns every award with its label, split and prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    exp,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log10,
    log2,
    month,
    negative,
    unwrap_udt,
    when,
    year,
    zeroifnull,
)

from bidsift.functions.numbers import percentage
from bidsift.models.examples import (
    N_FEATURES,
    categorical_tokens,
    make_examples,
    select_training_data,
    with_prediction,
    words,
)
from bidsift.operators import measures
from bidsift.operators.dimensions import with_org_name
from bidsift.plans.tables import Tables

TARGET_TENDER_TYPES = ("Works", "Goods", "Services")
MAX_ITERATIONS = 20
# Ridge penalty strength in pseudo-examples, so a buyer or vendor needs enough data to shift an estimate.
PRIOR_EXAMPLES = 10
# Total smoothing pseudo-count. Add-one smoothing per hash bucket would swamp the word counts of rarer classes.
PRIOR_WORDS = 1_000


def single_bid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each award's single-bid probability. A single bid with a low probability is anomalous.

    Uses logistic regression on buyer, vendor, type, size and timing. Predicts 0.5 if there is no training data.
    """
    tokens = categorical_tokens(
        org="org_id",
        vendor="vendor_id",
        portal="portal_type",
        type="tender_type",
        year="award_year",
        month=month("contract_at"),
        quality="value_quality",
        magnitude=when(
            ~col("value_is_suspect"), floor(2 * log10("contract_value_inr"))
        ),
        window=floor(log2(datediff("closing_at", "published_at") + 1)),
    )
    examples = make_examples(
        Tables.open(spark, data_dir).fact_award, col("bids_received") == 1, tokens
    )
    train = select_training_data(examples, col("label").cast("double"))
    n_train, n_single_bid = train.agg(count("*"), count_if(col("target") == 1)).first()
    if n_single_bid in (0, n_train):
        return with_prediction(
            examples, "p_single_bid", lit((n_single_bid + 1) / (n_train + 2))
        )

    model = LogisticRegression(**_ridge_params(n_train)).fit(train)
    probability = 1 / (1 + exp(negative("score")))
    return with_prediction(
        _with_score(examples, model), "p_single_bid", F.round(probability, 6)
    )


def tender_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify awards as Works, Goods or Services from their text, to impute missing or misparsed tender types.

    Uses Naive Bayes, which trains in a single pass.
    """
    label = when(col("tender_type").isin(*TARGET_TENDER_TYPES), col("tender_type"))
    examples = make_examples(
        Tables.open(spark, data_dir).fact_award, label, words("title", "description")
    )
    seen_types = sorted(
        select_training_data(examples, col("label"))
        .agg(collect_set("target"))
        .first()[0]
    )
    if len(seen_types) < 2:
        return with_prediction(
            examples, "predicted_type", lit((seen_types or TARGET_TENDER_TYPES)[0])
        )

    classes = lit(seen_types)
    train = select_training_data(examples, array_position(classes, col("label")) - 1)
    model = NaiveBayes(labelCol="target", smoothing=PRIOR_WORDS / N_FEATURES).fit(train)
    return with_prediction(
        model.transform(examples),
        "predicted_type",
        get(classes, col("prediction").cast("int")),
    )


def undisclosed_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each award's value in rupees, whether or not the buyer disclosed one.

    Uses ridge regression on log-transformed clean values, clipped to the training range. Estimates are medians,
    so aggregate them with ``disclosure_gap`` instead of summing directly. They are null if there is no training data.
    """
    estimates = _estimate_values(Tables.open(spark, data_dir).fact_award)
    return with_prediction(estimates, "estimated_value_inr", col("estimate"))


def disclosure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much spending is missing from each organisation's published total.

    Sums the value model's estimates for awards without a usable value. Summing medians underestimates the total,
    so the estimates are scaled by the ratio of actual to estimated total value on the test split.
    """
    tables = Tables.open(spark, data_dir)
    estimates = _estimate_values(
        tables.fact_award, keep=["org_id", "contract_value_inr", "value_is_suspect"]
    )
    (scale,) = (
        estimates.where(col("split") == "test")
        .agg(F.sum("label") / F.sum("estimate"))
        .first()
    )

    undisclosed_value = when(
        col("value_is_suspect"), col("estimate") * (scale or 1.0)
    ).otherwise(0)
    estimated_gap = F.round(F.sum(undisclosed_value))
    gaps = (
        estimates.where(isnotnull("org_id"))
        .groupBy("org_id")
        .agg(
            count("*").alias("n_awards"),
            count_if("value_is_suspect").alias("n_undisclosed"),
            measures.disclosed_value().alias("total_value"),
            estimated_gap.alias("estimated_gap_inr"),
            percentage(
                estimated_gap, estimated_gap + zeroifnull(measures.disclosed_value())
            ).alias("estimated_gap_pct"),
        )
    )
    return with_org_name(gaps, tables.org_names, "org_name").select(
        "org_id", "org_name", *gaps.columns[1:]
    )


def _estimate_values(awards: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fit the value model and return the awards as examples with an ``estimate`` in whole rupees."""
    context_tokens = categorical_tokens(
        org="org_id",
        vendor="vendor_id",
        portal="portal_type",
        type="tender_type",
        year=year("contract_at"),
        bids=ceil(log2("bids_received")),
    )
    label = when(col("value_quality") == "clean", col("contract_value_inr"))
    examples = make_examples(
        awards, label, concat(words("title", "description"), context_tokens), keep
    )
    train = select_training_data(examples, log("label"))
    n_train, min_target, max_target = train.agg(
        count("*"), F.min("target"), F.max("target")
    ).first()
    if min_target == max_target:
        return examples.withColumn("estimate", F.round(exp(lit(min_target))))

    model = LinearRegression(solver="l-bfgs", **_ridge_params(n_train)).fit(train)
    clipped_score = least(greatest("score", lit(min_target)), lit(max_target))
    return _with_score(examples, model).withColumn(
        "estimate", F.round(exp(clipped_score))
    )


def _with_score(
    examples: DataFrame, model: LogisticRegressionModel | LinearRegressionModel
) -> DataFrame:
    """Add a linear model's ``score``.

    Only the weights are sent to the executors. ``model.transform`` would also send the training summary, which
    references the session, and the session cannot be serialized once any job has used an ``Observation``.
    """
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(), inputCol="features", outputCol="terms"
    )
    score = aggregate(
        unwrap_udt("terms")["values"],
        lit(model.intercept),
        lambda acc, term: acc + term,
    )
    return scaler.transform(examples).withColumn("score", score)


def _ridge_params(n_train: int) -> dict[str, object]:
    return {
        "labelCol": "target",
        "maxIter": MAX_ITERATIONS,
        "regParam": PRIOR_EXAMPLES / n_train,
        "standardization": False,
    }
