"""DuckDB SQL fragments shared by the queries that accompany the reports."""

from collections.abc import Sequence

CLEAN_EVENTS_CTE = """
clean AS (
    SELECT * FROM (
        SELECT * FROM app_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) = 1
    )
    WHERE user_id IS NOT NULL AND year(event_ts) BETWEEN 2020 AND 2029
)"""

FEATURES_CTE = """
features AS (
    SELECT u.*,
        count(*) FILTER (event_name = 'onboarding_completed') > 0 AS activated,
        count(*) FILTER (event_name = 'ai_assistant_opened') > 0 AS ai_adopter,
        count(*) FILTER (event_name = 'subscription_started') > 0 AS subscribed,
        count(*) FILTER (event_name = 'ai_query_submitted') AS ai_query_count,
        count(*) FILTER (event_name = 'ai_response_rated') AS ai_rating_count,
        count(DISTINCT session_id) AS n_sessions,
        count(ingest_seq) AS n_events,
        count(DISTINCT event_ts::DATE) AS n_active_days,
        count(*) FILTER (event_name = 'project_created') AS n_projects,
        count(*) FILTER (event_name = 'document_uploaded') AS n_documents
    FROM app_users u LEFT JOIN clean e ON e.user_id = u.user_id
    GROUP BY ALL
)"""

ACTIVE_DAYS_CTE = """
active_days AS (
    SELECT DISTINCT user_id, event_ts::DATE - signup_date AS day
    FROM clean JOIN app_users USING (user_id)
)"""

STAGES = """
stages(stage_order, stage) AS (
    VALUES (1, 'signup'), (2, 'onboarding_started'), (3, 'onboarding_completed'),
        (4, 'project_created'), (5, 'ai_assistant_opened'), (6, 'output_saved')
)"""

TELEMETRY_CTE = """
telemetry AS (
    SELECT user_id, event_name, event_ts, body ->> 'model' AS model,
        CASE WHEN event_name = 'ai_response_received' THEN body ->> 'status' END AS status,
        CASE WHEN event_name = 'ai_response_received'
            AND regexp_full_match(body ->> 'latency_ms', '[0-9]{1,9}')
            THEN (body ->> 'latency_ms')::BIGINT END AS latency,
        CASE WHEN event_name = 'ai_response_rated'
            AND regexp_full_match(body ->> 'rating', '0{0,8}[1-5]')
            THEN (body ->> 'rating')::BIGINT END AS rating
    FROM (SELECT *, CASE WHEN json_valid(properties) THEN properties END AS body FROM clean)
)"""


def segment_members_cte(columns: Sequence[str]) -> str:
    """Build the ``members`` CTE, which maps each user to their segments."""
    selects = (
        f"SELECT user_id, '{name}' AS segment_col, {name} AS segment_value "
        f"FROM app_users WHERE {name} IS NOT NULL"
        for name in columns
    )
    return f"members AS ({' UNION ALL '.join(selects)})"


def rounded(expr: str, digits: int) -> str:
    """Build SQL that rounds half away from zero, using DECIMAL to absorb floating-point error."""
    return f"round(({expr})::DECIMAL(30, 10), {digits})::DOUBLE"


def ratio(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Build SQL for a ratio that is null when the denominator is zero."""
    expr = f"({numerator})::DOUBLE / nullif({denominator}, 0)"
    return expr if digits is None else rounded(expr, digits)


def percent(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Build SQL for a percentage that is null when the denominator is zero."""
    return ratio(f"100 * ({numerator})", denominator, digits)


def two_sided_p(z: str) -> str:
    """Build SQL for a z-score's two-sided p-value by numerically integrating Craig's formula."""
    integrand = f"exp(-pow({z} / sin((i + 0.5) * pi() / 40000), 2) / 2)"
    p_value = f"list_avg(list_transform(range(20000), lambda i: {integrand}))"
    return f"CASE WHEN {p_value} < 1e-300 THEN 0 ELSE {p_value} END"
