"""AI assistant performance reports."""

from pyspark.sql import DataFrame, SparkSession

from waymark.definitions import COST_PER_QUERY_USD, MONTHLY_PRICE_USD
from waymark.operators import assistant
from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import DataDir, Inputs


def ai_turns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each AI query to its response, rating and saved output."""
    return assistant.ai_turns(Inputs(spark, data_dir).events)


AI_TURNS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
numbered AS (
    SELECT *, row_number() OVER session AS place,
        count(*) FILTER (event_name = 'ai_query_submitted') OVER session AS turn
    FROM clean WINDOW session AS (PARTITION BY user_id, session_id ORDER BY event_ts, ingest_seq)
),
responses AS (
    SELECT * FROM numbered WHERE event_name = 'ai_response_received'
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, turn ORDER BY place) = 1
)
SELECT q.ingest_seq, q.user_id, q.session_id, q.event_ts AS query_ts, r.ingest_seq AS response_seq,
    (epoch_us(r.event_ts) - epoch_us(q.event_ts)) / 1000000 AS wait_seconds,
    count(*) FILTER (later.event_name = 'ai_response_rated') > 0 AS rated,
    count(*) FILTER (later.event_name = 'output_saved') > 0 AS saved
FROM numbered q
LEFT JOIN responses r ON r.user_id = q.user_id AND r.session_id = q.session_id AND r.turn = q.turn
LEFT JOIN numbered later ON later.user_id = r.user_id AND later.session_id = r.session_id
    AND later.turn = r.turn AND later.place > r.place
WHERE q.event_name = 'ai_query_submitted' GROUP BY ALL
"""


def ai_value_chain(
    spark: SparkSession,
    data_dir: DataDir,
    monthly_price: float = MONTHLY_PRICE_USD,
    cost_per_query: float = COST_PER_QUERY_USD,
) -> DataFrame:
    """Relate first-week AI usage to task success, retention and revenue (not a causal estimate)."""
    inputs = Inputs(spark, data_dir)
    return assistant.ai_value_chain(
        inputs.users, inputs.events, monthly_price, cost_per_query
    )


# Reference query for ai_value_chain, excluding its free-text output.
FIRST_WEEK_OUTCOMES_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE}, {sql.ACTIVE_DAYS_CTE},
outcomes AS (
    SELECT user_id, subscribed, count(ingest_seq) AS tasks, count(*) FILTER (saved) AS successes,
        CASE bool_or(saved) FILTER (query_ts::DATE - signup_date BETWEEN 0 AND 6)
            WHEN true THEN 'succeeded' WHEN false THEN 'tried' ELSE 'no_use' END AS outcome
    FROM features LEFT JOIN ({AI_TURNS_SQL}) USING (user_id) GROUP BY ALL
)
SELECT outcome AS first_week_outcome, count(*) AS n_users, sum(tasks)::BIGINT AS n_tasks,
    sum(successes)::BIGINT AS n_successful_tasks,
    100 * count(*) FILTER (user_id IN (SELECT user_id FROM active_days WHERE day = 30)) / n_users
        AS retention_pct,
    100 * count(*) FILTER (subscribed) / n_users AS subscribed_pct,
    (29 * count(*) FILTER (subscribed))::DOUBLE AS revenue_usd,
    0.012 * n_tasks::DOUBLE AS ai_cost_usd,
    ai_cost_usd / nullif(n_successful_tasks, 0) AS cost_per_successful_task_usd
FROM outcomes GROUP BY outcome
"""


def ai_response_quality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute weekly error rate, latency percentiles and ratings per AI model."""
    return assistant.ai_response_quality(Inputs(spark, data_dir).events)


AI_RESPONSE_QUALITY_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.TELEMETRY_CTE}
SELECT date_trunc('week', event_ts)::DATE AS week_start, model,
    count(*) FILTER (event_name = 'ai_response_received') AS n_responses,
    {sql.percent("count(*) FILTER (status <> 'ok')", "count(status)")} AS error_rate_pct,
    quantile_cont(latency::DOUBLE, 0.5) AS latency_p50_ms,
    quantile_cont(latency::DOUBLE, 0.95) AS latency_p95_ms,
    count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM telemetry WHERE event_name IN ('ai_response_received', 'ai_response_rated') GROUP BY ALL
"""
