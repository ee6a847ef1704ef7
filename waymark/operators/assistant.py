"""AI assistant quality metrics: turns, unanswered queries, errors, latency and ratings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    explode,
    lit,
    struct,
    when,
)

from waymark.definitions import (
    COST_PER_QUERY_USD,
    MONTHLY_PRICE_USD,
    OUTPUT_SAVED,
    QUERY_SUBMITTED,
    RESPONSE_RATED,
    RESPONSE_RECEIVED,
)
from waymark.functions.columns import count_rows, is_event, is_true, total
from waymark.functions.properties import (
    parse_assistant_properties,
    parse_non_negative_int,
)
from waymark.functions.ratios import percent, compute_cost, ratio
from waymark.functions.times import (
    day_of,
    interval_seconds,
    seconds_between,
    time_bucket,
    start_of_week,
)
from waymark.operators.grouping import stack
from waymark.operators.ordering import EVENT_ORDER, with_preceding_values
from waymark.operators.percentiles import exact_percentiles
from waymark.operators.retention import with_retention
from waymark.operators.skew import salted_join
from waymark.sources.scratch import materialize

RESPONSE_TIMEOUT_SECONDS = 60
SESSION_KEYS = ("user_id", "session_id")
VALUE_CHAIN_NOTE = (
    "A saved output is only a proxy for a successful task. The comparison is not causal: "
    "users sort themselves into these groups."
)
_LATENCY_PERCENTILES = {"latency_p50_ms": 0.5, "latency_p95_ms": 0.95}
# Latencies have at most nine digits, so the bucket count roughly equals the bucket width.
_LATENCY_BUCKETS = (30_000,)


def with_telemetry(events: DataFrame) -> DataFrame:
    """Add ``model``, plus ``failed`` and ``latency_ms`` for responses and ``rating`` for ratings.

    Each column is null if the properties are malformed, the key is missing or the value is invalid.
    """
    is_response = is_event(RESPONSE_RECEIVED)
    is_rating = is_event(RESPONSE_RATED)
    telemetry_col = col("telemetry")
    rating = parse_non_negative_int(telemetry_col["rating"])
    new_columns = {
        "model": telemetry_col["model"],
        "failed": when(is_response, telemetry_col["status"] != "ok"),
        "latency_ms": when(
            is_response, parse_non_negative_int(telemetry_col["latency_ms"])
        ),
        "rating": when(is_rating & rating.between(1, 5), rating),
    }
    telemetry = when(is_response | is_rating, parse_assistant_properties("properties"))
    return (
        events.withColumn("telemetry", telemetry)
        .withColumns(new_columns)
        .drop("telemetry")
    )


def ai_response_quality(events: DataFrame) -> DataFrame:
    """Compute error rate, exact latency percentiles and ratings per week and model."""
    keys = ["week_start", "model"]
    histogram = materialize(
        with_telemetry(events.filter(is_event(RESPONSE_RECEIVED, RESPONSE_RATED)))
        .groupBy(start_of_week("event_ts").alias("week_start"), "model", "latency_ms")
        .agg(
            count_if(is_event(RESPONSE_RECEIVED)).alias("responses"),
            count("failed").alias("with_status"),
            count_if("failed").alias("errors"),
            count("rating").alias("ratings"),
            F.sum("rating").alias("stars"),
        )
    )
    latencies = exact_percentiles(
        histogram,
        keys,
        "latency_ms",
        "responses",
        _LATENCY_PERCENTILES,
        _LATENCY_BUCKETS,
    )
    return (
        stack(histogram, latencies)
        .groupBy(*keys)
        .agg(
            F.sum("responses").alias("n_responses"),
            percent(F.sum("errors"), F.sum("with_status")).alias("error_rate_pct"),
            *[F.max(name).alias(name) for name in _LATENCY_PERCENTILES],
            F.sum("ratings").alias("n_ratings"),
            ratio(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
        )
    )


def ai_turns(events: DataFrame) -> DataFrame:
    """Return each query with its response, wait time, and whether a rating or save followed.

    A turn runs from a query to the next query in the same session. A query without a session
    has an empty turn.
    """
    is_query = is_event(QUERY_SUBMITTED)
    is_follow_up = is_event(RESPONSE_RECEIVED, RESPONSE_RATED, OUTPUT_SAVED)
    turn_events = events.filter(
        is_query | (is_follow_up & col("session_id").isNotNull())
    ).select(*SESSION_KEYS, *EVENT_ORDER, "event_name")
    query_seq = when(is_query, col("ingest_seq"))

    def build_sort_key(event_name: str) -> Column:
        return when(is_event(event_name), struct(*EVENT_ORDER))

    return (
        with_preceding_values(turn_events, SESSION_KEYS, {"open_turn": query_seq})
        .withColumn("turn", coalesce(query_seq, "open_turn"))
        .filter(col("turn").isNotNull())
        .groupBy("turn", *SESSION_KEYS)
        .agg(
            F.min(when(is_query, col("event_ts"))).alias("query_ts"),
            F.min(build_sort_key(RESPONSE_RECEIVED)).alias("response"),
            F.max(build_sort_key(RESPONSE_RATED)).alias("last_rating"),
            F.max(build_sort_key(OUTPUT_SAVED)).alias("last_save"),
        )
        .select(
            col("turn").alias("ingest_seq"),
            *SESSION_KEYS,
            "query_ts",
            col("response.ingest_seq").alias("response_seq"),
            seconds_between("query_ts", "response.event_ts").alias("wait_seconds"),
            is_true(col("last_rating") > col("response")).alias("rated"),
            is_true(col("last_save") > col("response")).alias("saved"),
        )
    )


def ai_value_chain(
    users: DataFrame,
    events: DataFrame,
    monthly_price: float = MONTHLY_PRICE_USD,
    cost_per_query: float = COST_PER_QUERY_USD,
) -> DataFrame:
    """Compute day-30 retention, revenue and AI cost by first-week assistant outcome.

    Each turn is a task, which succeeds if an output is saved. Users are segmented as ``succeeded``,
    ``tried`` or ``no_use`` based on days 0 to 6; task counts and costs are all-time totals.
    """

    def any_in_first_week(dates_col: str) -> Column:
        return exists(
            dates_col, lambda date: datediff(date, "signup_date").between(0, 6)
        )

    query_date = day_of("query_ts")
    tasks = (
        ai_turns(events)
        .groupBy("user_id")
        .agg(
            count_rows().alias("tasks"),
            count_if("saved").alias("successes"),
            collect_set(query_date).alias("tried_on"),
            collect_set(when(col("saved"), query_date)).alias("succeeded_on"),
        )
    )
    outcome = (
        when(any_in_first_week("succeeded_on"), "succeeded")
        .when(any_in_first_week("tried_on"), "tried")
        .otherwise("no_use")
    )
    n_tasks = total("tasks")
    n_successes = total("successes")
    n_subscribers = count_if("subscribed")
    return (
        with_retention(users, events, day=30)
        .join(tasks, "user_id", "left")
        .groupBy(outcome.alias("first_week_outcome"))
        .agg(
            count_rows().alias("n_users"),
            n_tasks.alias("n_tasks"),
            n_successes.alias("n_successful_tasks"),
            percent(count_if("retained"), count_rows()).alias("retention_pct"),
            percent(n_subscribers, count_rows()).alias("subscribed_pct"),
            compute_cost(n_subscribers, monthly_price).alias("revenue_usd"),
            compute_cost(n_tasks, cost_per_query).alias("ai_cost_usd"),
            compute_cost(n_tasks, cost_per_query, per=n_successes).alias(
                "cost_per_successful_task_usd"
            ),
            lit(VALUE_CHAIN_NOTE).alias("note"),
        )
    )


def select_ai_queries(events: DataFrame) -> DataFrame:
    """Select AI queries as ``ingest_seq, user_id, session_id, query_ts``."""
    return events.filter(is_event(QUERY_SUBMITTED)).select(
        "ingest_seq", *SESSION_KEYS, col("event_ts").alias("query_ts")
    )


def select_ai_responses(events: DataFrame) -> DataFrame:
    """Select AI responses that have a session as ``user_id, session_id, event_ts``."""
    has_session = col("session_id").isNotNull()
    return events.filter(is_event(RESPONSE_RECEIVED) & has_session).select(
        *SESSION_KEYS, "event_ts"
    )


def with_answered(
    queries: DataFrame,
    responses: DataFrame,
    salts: Mapping[str, int],
    timeout_seconds: int = RESPONSE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Add ``answered``: whether a same-session response arrived within the timeout (inclusive).

    Responses are aggregated into time buckets as wide as the timeout. A query is answered if the
    last response in its bucket is at or after it, or the first in the next bucket is within the
    timeout. Each query therefore joins to at most one summary row, however many responses its
    session has. ``salts`` mitigates skew from high-volume users.
    """
    event_ts = col("event_ts")
    response_bucket = col("own_slot")
    summaries = (
        responses.withColumn("own_slot", time_bucket(event_ts, timeout_seconds))
        .withColumn("slot", explode(array(response_bucket, response_bucket - 1)))
        .groupBy(*SESSION_KEYS, "slot")
        .agg(
            F.max(when(response_bucket == col("slot"), event_ts)).alias("last_in_slot"),
            F.min(when(response_bucket != col("slot"), event_ts)).alias(
                "first_in_next"
            ),
        )
    )
    query_ts = col("query_ts")
    is_answered = (col("last_in_slot") >= query_ts) | (
        col("first_in_next") <= query_ts + interval_seconds(timeout_seconds)
    )
    bucketed_queries = queries.withColumn(
        "slot", time_bucket(query_ts, timeout_seconds)
    )
    return salted_join(
        summaries, bucketed_queries, [*SESSION_KEYS, "slot"], "right", salts
    ).select(*queries.columns, is_true(is_answered).alias("answered"))
