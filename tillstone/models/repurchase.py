"""Predict each customer's repurchase probability from order recency and frequency."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import VALID_STATUSES
from tillstone.functions.amounts import sum_or_zero
from tillstone.functions.dates import truncate_to_month, month_diff, shift_month
from tillstone.functions.parsing import parse_date, prevent_filter_pushdown
from tillstone.operators.demand import Holdout
from tillstone.operators.lines import Statuses, filter_by_status
from tillstone.sources.scratch import materialize

# Train on four quarters by default, to cover every season while reflecting the current customer base.
TRAINING_PERIODS = 4

_RECENT_MONTHS = (3, 6, 12)


def _build_feature_snapshots(
    orders: DataFrame, cutoffs: list[date], horizon: int
) -> DataFrame:
    """Build point-in-time features per customer and cutoff, labelled by repurchase within ``horizon`` months."""
    day = F.col("day")
    month = F.col("month")
    cutoff = F.col("cutoff")
    activity = (
        orders.select(
            "customer_id", prevent_filter_pushdown(parse_date("placed_at")).alias("day")
        )
        .dropna()
        .groupBy("customer_id", truncate_to_month(day).alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    before_cutoff = month < cutoff
    order_count = F.sum(F.when(before_cutoff, F.col("orders")))
    days_since_last = F.datediff(
        cutoff, F.max(F.when(before_cutoff, F.col("last_day")))
    )
    days_since_first = F.datediff(
        cutoff, F.min(F.when(before_cutoff, F.col("first_day")))
    )
    features = [
        order_count,
        days_since_last,
        days_since_first,
        days_since_last * order_count / days_since_first,
        *(
            sum_or_zero(
                F.when(
                    before_cutoff & (month_diff(month, cutoff) <= n), F.col("orders")
                )
            )
            for n in _RECENT_MONTHS
        ),
    ]
    return (
        activity.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            order_count.alias("order_count"),
            days_since_last.alias("days_since_last"),
            F.bool_or(~before_cutoff & (month < F.add_months(cutoff, horizon))).alias(
                "bought_again"
            ),
            F.array(*map(F.log1p, features)).alias("inputs"),
        )
        .filter("order_count IS NOT NULL")
    )


def predict_repurchase(
    orders: DataFrame,
    holdout: Holdout,
    statuses: Statuses = VALID_STATUSES,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return each customer's ``probability`` of ordering during the holdout, along with the actual outcome.

    A logistic regression is trained on the preceding ``training_periods`` periods, each as long as the holdout.
    If the training set is empty or has only one class, every customer gets the Laplace-smoothed base rate.
    """
    horizon = holdout.months
    cutoffs = [
        shift_month(holdout.start, -horizon * period)
        for period in range(training_periods + 1)
    ]
    snapshots = materialize(
        _build_feature_snapshots(filter_by_status(orders, statuses), cutoffs, horizon)
    ).withColumns(
        {
            "features": array_to_vector("inputs"),
            "label": F.col("bought_again").cast("double"),
        }
    )
    train_df = snapshots.filter(holdout.follows("cutoff"))
    test_df = snapshots.filter(holdout.covers("cutoff"))
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(
            regParam=1e-3, maxIter=25, tol=1e-4, probabilityCol="odds"
        ).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "probability", vector_to_array("odds")[1]
        )
    else:
        scored = test_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(
        "customer_id", "order_count", "days_since_last", "bought_again", "probability"
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the predicted and actual repurchase rates."""
    labelled = scores.withColumn("label", F.col("bought_again").cast("double"))
    has_both_classes = labelled.select("label").distinct().count() == 2
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return labelled.agg(
        F.count("*").alias("customers"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg("probability").alias("predicted_share"),
        F.avg("label").alias("actual_share"),
    )
