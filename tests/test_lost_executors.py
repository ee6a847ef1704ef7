"""Tests that results remain correct when all executor data is lost mid-job."""

from pyspark.sql import SparkSession

from tests.comparison import assert_matches_sql
from waymark.reports import engagement, processed
from waymark.streaming.backfill import stream_clean_events
from waymark.streaming.ingest import CleanEvents


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def inject_executor_loss_before(spark: SparkSession, func):
    def wrapper(*args):
        simulate_executor_loss(spark)
        return func(*args)

    return wrapper


def test_slice_boundaries_are_stable_after_executor_loss(spark, awkward_dir):
    transitions_df = engagement.event_transitions(spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(transitions_df, awkward_dir, engagement.EVENT_TRANSITIONS_SQL)


def test_micro_batch_can_be_recomputed_after_state_update(
    spark, awkward_dir, monkeypatch
):
    def advance_state_and_store(job, updates_df, batch):
        updates_df.count()
        store_after_executor_loss(job, updates_df, batch)

    store_after_executor_loss = inject_executor_loss_before(spark, CleanEvents.store)
    monkeypatch.setattr(CleanEvents, "store", advance_state_and_store)
    clean_df = stream_clean_events(spark, awkward_dir)
    assert_matches_sql(clean_df, awkward_dir, processed.CLEAN_EVENTS_SQL)
