"""Bundled SQL analyses and a runner for any list of labelled statements.

Statements reference published tables through named parameters matching the unqualified table
name, as in ``FROM IDENTIFIER(:events)``, so the same SQL works in any namespace.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from importlib import resources
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from waymark.plans.publish import NAMESPACE, publish_tables, publish_views
from waymark.reports import sql_fragments as sql
from waymark.reports.funnels import FUNNEL_SQL
from waymark.reports.inputs import Inputs
from waymark.reports.retention import COHORT_RETENTION_SQL
from waymark.sources.scratch import materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 15
# Statements in the ``sql`` directory, in execution order.
PACK = (
    "funnel",
    "cohort_retention",
    "ab_lift",
    "ai_adoption_retention",
    "engagement_quartiles",
    "time_to_activation",
)
_OUTCOMES = pa.schema(
    {
        "statement_no": pa.int32(),
        "label": pa.string(),
        "status": pa.string(),
        "n_rows": pa.int64(),
        "n_preview": pa.int32(),
        "error_message": pa.string(),
    }
)


def statement(name: str) -> str:
    """Load the Spark SQL text of a bundled analysis."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def run_statements(
    spark: SparkSession,
    statements: Sequence[tuple[str, str]],
    published: Mapping[str, str],
) -> DataFrame:
    """Run labelled statements in order, logging a row count and preview for each result.

    A failed statement is logged and does not stop the others. Returns one status row per statement.
    """
    outcomes = []
    for statement_no, (label, sql_text) in enumerate(statements, 1):
        outcome = {"statement_no": statement_no, "label": label}
        try:
            result = materialize(spark.sql(sql_text, args=dict(published)))
            n_rows, preview = result.count(), result.take(PREVIEW_ROWS)
        except (PySparkException, Py4JJavaError) as error:
            log.error("%s failed: %s", label, error)
            outcome |= {"status": "error", "error_message": str(error)}
        else:
            lines = (" | ".join(map(str, row)) for row in [result.columns, *preview])
            log.info("%s: %d rows\n%s", label, n_rows, "\n".join(lines))
            outcome |= {"status": "ok", "n_rows": n_rows, "n_preview": len(preview)}
        outcomes.append(outcome)
    return spark.createDataFrame(pa.Table.from_pylist(outcomes, _OUTCOMES))


def sql_pack_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    sql_files: Sequence[str] = (),
) -> DataFrame:
    """Publish the four tables and run all six bundled analyses, continuing if one fails.

    ``sql_files`` are local files with one statement each, run after the bundled analyses.
    """
    statements = [(f"sql_{name}", statement(name)) for name in PACK]
    statements += [
        (path.stem, path.read_text(encoding="utf-8")) for path in map(Path, sql_files)
    ]
    published = publish_tables(Inputs(spark, data_dir), output_dir, namespace)
    return run_statements(spark, statements, published)


def _run_standalone_statement(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    views = {"users": inputs.users, "events": inputs.events}
    published = publish_views(views, f"{NAMESPACE}_{uuid.uuid4().hex}")
    try:
        return spark.sql(statement(name), args=published)
    finally:
        for view in published.values():
            spark.catalog.dropTempView(view)


def sql_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activation funnel. Conversion rates are null when the denominator is zero."""
    return _run_standalone_statement(spark, data_dir, "funnel")


SQL_FUNNEL_SQL = f"""
SELECT stage_order, stage, users_reached,
    CASE WHEN lag(users_reached) OVER journey > 0 THEN conversion_from_previous_pct END
        AS conversion_from_previous_pct,
    CASE WHEN first(users_reached) OVER journey > 0 THEN conversion_from_start_pct END
        AS conversion_from_start_pct
FROM ({FUNNEL_SQL}) WINDOW journey AS (ORDER BY stage_order)
"""


def sql_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly signup cohort over weeks 0 to 8."""
    return _run_standalone_statement(spark, data_dir, "cohort_retention")


SQL_COHORT_RETENTION_SQL = f"""
SELECT * RENAME (weeks_since_signup AS week_number)
FROM ({COHORT_RETENTION_SQL}) WHERE weeks_since_signup <= 8
"""


def sql_ab_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment group's activation rate and its lift over the lowest rate."""
    return _run_standalone_statement(spark, data_dir, "ab_lift")


SQL_AB_LIFT_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE},
arms AS (
    SELECT experiment_group, count(*) AS n_users, count(*) FILTER (activated) AS n_activated,
        {sql.percent("n_activated", "n_users", 2)} AS activation_rate_pct
    FROM features GROUP BY experiment_group
)
SELECT *, {sql.rounded("activation_rate_pct - (SELECT min(activation_rate_pct) FROM arms)", 2)}
    AS lift_vs_lowest_pp
FROM arms
"""


def sql_ai_adoption_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-30 retention for AI adopters and non-adopters."""
    return _run_standalone_statement(spark, data_dir, "ai_adoption_retention")


SQL_AI_ADOPTION_RETENTION_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE}, {sql.ACTIVE_DAYS_CTE}
SELECT if(ai_adopter, 'AI adopter', 'Non-adopter') AS segment, count(*) AS n_users,
    count(day) AS retained_day_30,
    {sql.percent("count(day)", "count(*)", 2)} AS retention_day_30_pct
FROM features f LEFT JOIN active_days a ON a.user_id = f.user_id AND day = 30 GROUP BY ALL
"""


def sql_engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group AI assistant users into quartiles by query count."""
    return _run_standalone_statement(spark, data_dir, "engagement_quartiles")


SQL_ENGAGEMENT_QUARTILES_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
tiers AS (
    SELECT count(*) AS queries, (ntile(4) OVER (ORDER BY count(*)))::INT AS quartile
    FROM clean WHERE event_name = 'ai_query_submitted' GROUP BY user_id
)
SELECT quartile,
    ['Low engagement', 'Medium engagement', 'High engagement', 'Power users'][quartile] AS segment,
    count(*) AS n_users, {sql.rounded("avg(queries)", 2)} AS avg_ai_queries,
    min(queries) AS min_queries, max(queries) AS max_queries
FROM tiers GROUP BY quartile
"""


def sql_time_to_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median hours from signup to onboarding completion."""
    return _run_standalone_statement(spark, data_dir, "time_to_activation")


SQL_TIME_TO_ACTIVATION_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
waits AS (
    SELECT (epoch_us(event_ts) - epoch_us(signup_date::TIMESTAMP)) / 3600000000 AS hours
    FROM clean JOIN app_users USING (user_id) WHERE event_name = 'onboarding_completed'
)
SELECT count(*) AS n_activations, {sql.rounded("avg(hours)", 2)} AS avg_hours_to_activate,
    {sql.rounded("list(hours ORDER BY hours)[count(*) // 2]", 2)} AS median_hours_to_activate,
    {sql.rounded("median(hours)", 2)} AS true_median_hours
FROM waits
"""
