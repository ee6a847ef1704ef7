"""Headline KPI reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waymark.definitions import TRAIT_SEGMENTS
from waymark.operators import kpis
from waymark.reports import sql_fragments as sql
from waymark.reports.funnels import FUNNEL_SQL
from waymark.reports.inputs import DataDir, Inputs


def kpi_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return acquisition, activation, engagement, monetization and AI usage KPIs in one row."""
    inputs = Inputs(spark, data_dir)
    return kpis.kpi_summary(inputs.users, inputs.events)


KPI_SUMMARY_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE},
daily AS (SELECT count(DISTINCT user_id) AS dau FROM clean GROUP BY event_ts::DATE),
queries AS (SELECT * FROM clean WHERE event_name = 'ai_query_submitted')
SELECT count(*) AS new_users,
    {sql.rounded("100 * avg(activated::INT)", 2)} AS onboarding_completion_rate_pct,
    {sql.rounded("SELECT avg(dau) FROM daily", 1)} AS dau_avg,
    {sql.ratio("SELECT count(*) FROM queries", "count(*)", 2)} AS ai_interactions_per_user,
    {sql.rounded("100 * avg(ai_adopter::INT)", 2)} AS ai_adoption_pct,
    {sql.rounded("100 * avg(subscribed::INT)", 2)} AS free_to_paid_conversion_pct,
    {sql.rounded("avg(ai_query_count) FILTER (ai_adopter)", 2)} AS avg_ai_queries_per_adopter
FROM features
"""


def scoped_kpi(
    spark: SparkSession,
    data_dir: DataDir,
    devices: Sequence[str] = ("mobile", "tablet"),
) -> DataFrame:
    """Compute the KPIs and the funnel bottleneck for users of the given devices."""
    inputs = Inputs(spark, data_dir)
    return kpis.scoped_kpi(inputs.users, inputs.events, devices)


SCOPED_KPI_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
scoped_users AS (SELECT * FROM app_users WHERE device IN ('mobile', 'tablet')),
scoped_events AS (SELECT * FROM clean WHERE user_id IN (SELECT user_id FROM scoped_users))
SELECT * FROM (
    WITH app_users AS (FROM scoped_users), app_events AS (FROM scoped_events),
    funnel AS ({FUNNEL_SQL})
    SELECT *,
        (SELECT users_reached FROM funnel WHERE stage = 'output_saved') AS output_saved_users,
        (SELECT first(stage ORDER BY conversion_from_previous_pct, stage_order) FROM funnel)
            AS bottleneck_stage,
        (SELECT min(conversion_from_previous_pct) FROM funnel) AS bottleneck_pct
    FROM ({KPI_SUMMARY_SQL})
)
"""


def kpi_cube(
    spark: SparkSession, data_dir: DataDir, dimensions: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Compute KPIs for every combination of device, channel and country, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return kpis.kpi_cube(inputs.users, inputs.events, dimensions)


KPI_CUBE_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE},
calendars AS (SELECT user_id, list(DISTINCT event_ts::DATE) AS dates FROM clean GROUP BY user_id)
SELECT grouping(device, acquisition_channel, country)::INT AS rolled_up,
    device, acquisition_channel, country, count(*) AS n_users,
    100 * sum(activated::INT) / count(*) AS activated_pct,
    100 * sum(ai_adopter::INT) / count(*) AS ai_adoption_pct,
    100 * sum(subscribed::INT) / count(*) AS subscribed_pct,
    sum(ai_query_count) / count(*) AS ai_queries_per_user,
    {sql.ratio("sum(n_active_days)", "list_unique(flatten(list(dates)))")} AS dau_avg
FROM features LEFT JOIN calendars USING (user_id)
GROUP BY CUBE (device, acquisition_channel, country) HAVING count(*) > 0
"""
