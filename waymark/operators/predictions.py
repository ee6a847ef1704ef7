"""User-level models: subscription propensity, treatment uplift and propensity weighting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    concat,
    count_if,
    datediff,
    exp,
    floor,
    lit,
    log1p,
    when,
    xxhash64,
)

from waymark.definitions import (
    ARMS,
    ASSISTANT_OPENED,
    COLLABORATION_INVITED,
    DOCUMENT_UPLOADED,
    ONBOARDING_COMPLETED,
    OUTPUT_SAVED,
    PROJECT_CREATED,
    QUERY_SUBMITTED,
    SIGNUP_TRAITS,
    SUBSCRIPTION_STARTED,
    TREATMENT,
)
from waymark.functions.columns import alias_columns, count_rows, is_true, total
from waymark.functions.ratios import percent
from waymark.functions.times import day_of, start_of_month
from waymark.operators.experiments import (
    ARM_SIZES,
    arm_counts,
    in_arm,
    with_two_proportion_test,
)
from waymark.operators.features import event_count_aggregates
from waymark.operators.logistic import fit_logistic, encode_indicators
from waymark.operators.retention import with_retention
from waymark.sources.scratch import materialize

# First-week events used as features in the subscription model.
EARLY_FEATURE_EVENTS = (
    ONBOARDING_COMPLETED,
    PROJECT_CREATED,
    DOCUMENT_UPLOADED,
    ASSISTANT_OPENED,
    QUERY_SUBMITTED,
    OUTPUT_SAVED,
    COLLABORATION_INVITED,
)
OBSERVATION_WINDOW_DAYS = 7
LAST_LABEL_DAY = 30
UPLIFT_BAND_PP = 5


def subscription_candidates(users: DataFrame, events: DataFrame) -> DataFrame:
    """Build first-week features for users who had not subscribed by the end of that week.

    ``label`` is true if they went on to subscribe by day 30.
    """
    feature_events = {name: name for name in EARLY_FEATURE_EVENTS}
    daily_counts = events.groupBy("user_id", day_of("event_ts").alias("date")).agg(
        count_rows().alias("first_week_events"),
        *alias_columns(
            event_count_aggregates(
                {**feature_events, "subscriptions": SUBSCRIPTION_STARTED}
            )
        ),
    )
    days_since_signup = datediff("date", "signup_date")
    in_first_week = days_since_signup.between(0, OBSERVATION_WINDOW_DAYS - 1)
    subscribed_on = col("subscribed_on")
    return (
        users.select("user_id", "signup_date", "experiment_group", *SIGNUP_TRAITS)
        .join(daily_counts, "user_id", "left")
        .groupBy("user_id", "signup_date", "experiment_group", *SIGNUP_TRAITS)
        .agg(
            *[
                total(when(in_first_week, col(name))).alias(name)
                for name in ("first_week_events", *feature_events)
            ],
            count_if(in_first_week).alias("first_week_days"),
            F.min(when(col("subscriptions") > 0, days_since_signup)).alias(
                "subscribed_on"
            ),
        )
        .filter(~is_true(subscribed_on < OBSERVATION_WINDOW_DAYS))
        .withColumn("label", is_true(subscribed_on <= LAST_LABEL_DAY))
        .drop("subscribed_on")
    )


def subscription_propensity(users: DataFrame, events: DataFrame) -> DataFrame:
    """Score subscription propensity for the latest signup month, training on all earlier months.

    The model uses only first-week activity and attributes known at signup.
    """
    latest_month = users.agg(F.max(start_of_month("signup_date"))).first()[0]
    is_latest = start_of_month("signup_date") == lit(latest_month)
    count_cols = ("first_week_events", "first_week_days", *EARLY_FEATURE_EVENTS)
    log_counts = {f"log_{name}": log1p(name) for name in count_cols}
    candidates = materialize(subscription_candidates(users, events)).withColumns(
        log_counts
    )
    indicators = encode_indicators([*SIGNUP_TRAITS, "experiment_group"])
    model = fit_logistic(
        candidates.filter(~is_latest), "label", indicators, list(log_counts)
    )
    return candidates.filter(is_latest).select(
        "user_id", "label", "first_week_events", model.chance(indicators).alias("score")
    )


def adjusted_adopter_retention(
    users: DataFrame,
    events: DataFrame,
    day: int = 30,
    covariates: Sequence[str] = SIGNUP_TRAITS,
) -> DataFrame:
    """Compute retention for AI adopters, non-adopters and propensity-weighted non-adopters.

    Each non-adopter is weighted by their predicted odds of adopting. This removes the part of the
    gap explained by activation and the covariates; the remainder is still only an association.
    """
    strata = materialize(
        with_retention(users, events, day)
        .groupBy(*covariates, "activated", "ai_adopter", "retained")
        .count()
    )
    encoded = encode_indicators(covariates)
    indicators = when(col("activated"), array_append(encoded, "activated")).otherwise(
        encoded
    )
    model = fit_logistic(strata, "ai_adopter", indicators, weight="count")
    is_adopter = col("ai_adopter")
    n_users = col("count")
    n_adopters = when(is_adopter, n_users)
    n_non_adopters = when(~is_adopter, n_users)
    weights = {
        "adopter_retention_pct": n_adopters,
        "other_retention_pct": n_non_adopters,
        "weighted_other_retention_pct": n_non_adopters
        * exp(model.log_odds(indicators)),
    }
    return strata.agg(
        total(n_adopters).alias("n_adopters"),
        total(n_non_adopters).alias("n_others"),
        *[
            percent(total(when(col("retained"), weight)), F.sum(weight)).alias(name)
            for name, weight in weights.items()
        ],
    )


def activation_uplift(
    train_df: DataFrame,
    scoring_df: DataFrame,
    covariates: Sequence[str] = SIGNUP_TRAITS,
) -> DataFrame:
    """Add each user's activation probability in both arms, and the ``uplift``, to ``scoring_df``.

    Fits one logistic model to the randomised users in ``train_df``, using the covariates, the
    treatment and their interactions. Regularisation shrinks the effects of rare categories towards
    the main treatment effect. No post-signup features are used, so users outside the experiment
    can also be scored.
    """
    control = encode_indicators(covariates)
    treated = array_append(
        concat(control, encode_indicators(covariates, "treated:")), "treated"
    )
    randomised = train_df.filter(col("experiment_group").isin(*ARMS))
    indicators = when(in_arm(TREATMENT), treated).otherwise(control)
    model = fit_logistic(randomised, "activated", indicators, exempt=["treated"])
    probs = {
        "chance_control": model.chance(control),
        "chance_treatment": model.chance(treated),
    }
    return scoring_df.withColumns(probs).withColumn(
        "uplift", col("chance_treatment") - col("chance_control")
    )


def uplift_validation(
    features: DataFrame, covariates: Sequence[str] = SIGNUP_TRAITS
) -> DataFrame:
    """Compare predicted and observed uplift using two-fold cross-validation.

    Users are split into two folds by a hash of their ID, and each fold is scored by a model
    trained on the other. They are then grouped into five-percentage-point bands of predicted
    uplift, and the lift is measured per band. Targeting is worthwhile if it rises with the band.
    """
    folds = materialize(
        features.filter(col("experiment_group").isin(*ARMS))
        .withColumn("first_half", xxhash64("user_id") < 0)
        .select(*covariates, "experiment_group", "activated", "first_half")
    )
    fold_a = folds.filter("first_half")
    fold_b = folds.filter(~col("first_half"))
    scored = activation_uplift(fold_a, fold_b, covariates).unionByName(
        activation_uplift(fold_b, fold_a, covariates)
    )
    band = floor(100 * col("uplift") / UPLIFT_BAND_PP) * UPLIFT_BAND_PP
    counts = scored.groupBy(band.cast("int").alias("band_from_pp")).agg(
        (100 * avg("uplift")).alias("predicted_lift_pp"), *alias_columns(arm_counts())
    )
    lift_cols = ["predicted_lift_pp", "absolute_lift_pp", "ci_low_pp", "ci_high_pp"]
    return with_two_proportion_test(counts).select(
        "band_from_pp", *ARM_SIZES, *lift_cols
    )
