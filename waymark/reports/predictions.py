"""Per-user predictions and model evaluation reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from waymark.definitions import SIGNUP_TRAITS
from waymark.operators import predictions
from waymark.operators.logistic import area_under_roc
from waymark.reports.inputs import DataDir, Inputs
from waymark.sources.scratch import materialize

log = logging.getLogger(__name__)


def _propensity_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return predictions.subscription_propensity(inputs.users, inputs.events)


def _compute_auc(scores: DataFrame) -> DataFrame:
    return area_under_roc(scores, "label", ["score", "first_week_events"])


def subscription_propensity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each new user's probability of subscribing by day 30 from first-week data.

    Logs the held-out AUC.
    """
    scores = materialize(_propensity_scores(spark, data_dir))
    for row in _compute_auc(scores).collect():
        log.info("area under the ROC curve of %s: %s", row.ranked_by, row.auc)
    return scores


def subscription_propensity_accuracy(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Compare the subscription model's held-out AUC with a first-week event count baseline."""
    return _compute_auc(_propensity_scores(spark, data_dir))


def activation_uplift(
    spark: SparkSession, data_dir: DataDir, min_uplift: float = 0.0
) -> DataFrame:
    """Predict the treatment's uplift in each user's activation probability from signup attributes.

    ``targeted`` flags users for rollout when their uplift exceeds ``min_uplift``.
    """
    inputs = Inputs(spark, data_dir)
    users = inputs.users.select("user_id", "experiment_group", *SIGNUP_TRAITS)
    scored_df = predictions.activation_uplift(inputs.features("activated"), users)
    return scored_df.withColumn("targeted", scored_df["uplift"] > min_uplift)


def activation_uplift_validation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare predicted and observed lift on held-out users, binned by predicted uplift."""
    return predictions.uplift_validation(Inputs(spark, data_dir).features("activated"))
