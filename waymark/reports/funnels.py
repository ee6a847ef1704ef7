"""Funnel reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waymark.definitions import ALL_SEGMENTS, FUNNEL_STAGES
from waymark.operators import funnels, sketches
from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import DataDir, Inputs
from waymark.sources import tables


def _conversions_sql(partition_keys: str) -> str:
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY stage_order)"
    return f"""
SELECT *,
    coalesce({sql.percent("users_reached", f"lag(users_reached) {window}", 2)}, 100)
        AS conversion_from_previous_pct,
    coalesce({sql.percent("users_reached", f"first(users_reached) {window}", 2)}, 0)
        AS conversion_from_start_pct
FROM reached"""


_REACHED_SQL = """
CASE WHEN stage = 'signup' THEN (SELECT count(*) FROM app_users)
    ELSE (SELECT count(DISTINCT user_id) FROM clean WHERE event_name = stage) END"""


def funnel(
    spark: SparkSession, data_dir: DataDir, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute the activation funnel: users per stage, with conversion per step and from signup."""
    inputs = Inputs(spark, data_dir)
    return funnels.funnel(inputs.users, inputs.events, stages)


FUNNEL_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.STAGES},
reached AS (SELECT *, {_REACHED_SQL} AS users_reached FROM stages)
{_conversions_sql("stage_order > 0")}
"""


def funnel_by_segment(
    spark: SparkSession,
    data_dir: DataDir,
    segment_by: Sequence[str] = ALL_SEGMENTS,
    stages: Sequence[str] = FUNNEL_STAGES,
) -> DataFrame:
    """Compute the funnel for each experiment group, device, acquisition channel and country."""
    inputs = Inputs(spark, data_dir)
    return funnels.funnel_by_segment(inputs.users, inputs.events, segment_by, stages)


FUNNEL_BY_SEGMENT_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.STAGES}, {sql.segment_members_cte(ALL_SEGMENTS)},
reached AS (
    SELECT segment_col, segment_value, stage_order, stage,
        count(*) FILTER (stage = 'signup' OR EXISTS (
            SELECT 1 FROM clean e WHERE e.user_id = members.user_id AND e.event_name = stage
        )) AS users_reached
    FROM members, stages GROUP BY 1, 2, 3, 4
)
{_conversions_sql("segment_col, segment_value")}
"""


def funnel_by_platform(
    spark: SparkSession, data_dir: DataDir, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute the funnel for each platform, using only events."""
    return funnels.event_funnel(Inputs(spark, data_dir).events, ["platform"], stages)


FUNNEL_BY_PLATFORM_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.STAGES},
reached AS (
    SELECT platform, stage_order, stage,
        count(DISTINCT user_id) FILTER (event_name = stage) AS users_reached
    FROM clean, stages WHERE platform IS NOT NULL GROUP BY ALL
)
{_conversions_sql("platform")}
"""


def custom_funnels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute all analyst-defined funnels, each with its own stages."""
    inputs = Inputs(spark, data_dir)
    return funnels.custom_funnels(
        inputs.users, inputs.events, inputs.read(tables.FUNNEL_STEPS)
    )


CUSTOM_FUNNELS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
stages AS (
    SELECT funnel_name,
        (row_number() OVER (PARTITION BY funnel_name ORDER BY step_no))::INT AS stage_order,
        event_name AS stage
    FROM funnel_steps
),
reached AS (SELECT *, {_REACHED_SQL} AS users_reached FROM stages)
{_conversions_sql("funnel_name")}
"""


def funnel_bottleneck(
    spark: SparkSession, data_dir: DataDir, segment_by: Sequence[str] = ALL_SEGMENTS
) -> DataFrame:
    """Find the stage with the lowest conversion rate, overall and per segment."""
    inputs = Inputs(spark, data_dir)
    return funnels.funnel_bottleneck(inputs.users, inputs.events, segment_by)


FUNNEL_BOTTLENECK_SQL = f"""
SELECT * EXCLUDE (conversion_from_start_pct),
    coalesce(lag(users_reached) OVER (PARTITION BY segment_col, segment_value ORDER BY stage_order)
        - users_reached, 0) AS users_lost
FROM (
    SELECT 'all' AS segment_col, 'all' AS segment_value, * FROM ({FUNNEL_SQL})
    UNION ALL SELECT * FROM ({FUNNEL_BY_SEGMENT_SQL})
)
QUALIFY row_number() OVER (
    PARTITION BY segment_col, segment_value ORDER BY conversion_from_previous_pct, stage_order
) = 1
"""


def ordered_funnel(
    spark: SparkSession, data_dir: DataDir, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute the funnel in strict time order, with the median time between stages."""
    inputs = Inputs(spark, data_dir)
    return funnels.ordered_funnel(inputs.users, inputs.events, stages)


ORDERED_FUNNEL_SQL = f"""
WITH RECURSIVE {sql.CLEAN_EVENTS_CTE}, {sql.STAGES},
progress(user_id, stage_order, reached_at, hours) AS (
    SELECT user_id, 1, signup_date::TIMESTAMP, NULL::DOUBLE FROM app_users
    UNION ALL
    SELECT p.user_id, s.stage_order, min(event_ts),
        (epoch_us(min(event_ts)) - epoch_us(p.reached_at)) / 3600000000
    FROM progress p
    JOIN stages s ON s.stage_order = p.stage_order + 1
    JOIN clean e ON e.user_id = p.user_id AND event_name = stage AND event_ts >= p.reached_at
    GROUP BY p.user_id, s.stage_order, p.reached_at
)
SELECT stage_order, stage, count(user_id) AS users_reached,
    {sql.percent("count(user_id)", "lag(count(user_id)) OVER (ORDER BY stage_order)")}
        AS conversion_from_previous_pct,
    median(hours) AS median_hours_from_previous
FROM stages LEFT JOIN progress USING (stage_order) GROUP BY stage_order, stage
"""


def approx_time_to_stage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate percentiles of the hours from signup to each stage, per experiment arm."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_time_to_stage(inputs.users, inputs.events)
