"""Deduplicate and validate raw events, and report the rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    when,
)

from waymark.definitions import MIN_EVENT_DATE, MAX_EVENT_DATE_EXCLUSIVE
from waymark.functions.columns import count_rows, is_true
from waymark.functions.times import start_of_day
from waymark.sources.key_filter import find_duplicate_hashes, split_duplicate_candidates

# One salt per bit of a long, so a set of salts fits in a single bitmask.
_NUM_SALTS = 64


def has_valid_timestamp() -> Column:
    """Return whether ``event_ts`` is within the valid date range, or null if it is null."""
    event_ts = col("event_ts")
    return (event_ts >= start_of_day(lit(MIN_EVENT_DATE))) & (
        event_ts < start_of_day(lit(MAX_EVENT_DATE_EXCLUSIVE))
    )


def is_valid_event() -> Column:
    """Return whether a record has a non-null ``user_id`` and a valid timestamp."""
    return (
        col("user_id").isNotNull() & col("event_ts").isNotNull() & has_valid_timestamp()
    )


def filter_by_sequence(df: DataFrame, selected: DataFrame, seq_col: str) -> DataFrame:
    """Keep the rows whose unique ``seq_col`` value appears in ``selected``.

    ``selected`` has about as many rows as ``df``, even if Spark's size estimate for one column is
    small. The hint prevents a broadcast and requests a sort-merge join, which can spill to disk.
    """
    join_keys = selected.select(seq_col).hint("merge")
    return df.join(join_keys, seq_col, "left_semi").select(*df.columns)


def deduplicate_by_key(df: DataFrame, key: str, seq_col: str) -> DataFrame:
    """Keep the row with the lowest ``seq_col`` for each key. ``seq_col`` must be unique.

    Null keys form one group. Only the key and sequence number are shuffled by key, after map-side
    aggregation, and full rows are then joined on the unique sequence number, which avoids hot keys.
    Downstream filters and projections are still pushed down to the scan of the full rows.
    """
    return filter_by_sequence(
        df, df.groupBy(key).agg(F.min(seq_col).alias(seq_col)), seq_col
    )


def deduplicate_events(raw: DataFrame, narrow: bool = False) -> DataFrame:
    """Keep the first ingested record for each event id, whether or not it is valid.

    A hash pre-pass finds candidate duplicate ids, and only their rows are shuffled. The rest keep
    their storage order, preserving session locality for compression and aggregation. Callers that
    read few columns or event types can set ``narrow`` to get the same rows without the pre-pass.
    """
    if narrow:
        return deduplicate_by_key(raw, "event_id", "ingest_seq")
    unique_events, candidates = split_duplicate_candidates(
        raw, "event_id", find_duplicate_hashes(raw, "event_id")
    )
    return unique_events.unionByName(
        deduplicate_by_key(candidates, "event_id", "ingest_seq")
    )


def clean_events(raw: DataFrame, narrow: bool = False) -> DataFrame:
    """Deduplicate events, then drop those without a ``user_id`` or a valid timestamp.

    If an event's first record is invalid, a later valid duplicate does not replace it.
    """
    return deduplicate_events(raw, narrow).filter(is_valid_event())


def rejected_events(raw: DataFrame) -> DataFrame:
    """Return every row that cleaning removes, with all its columns and the rejection reason.

    ``lost_sound_copy`` flags a valid duplicate of an event whose first record was rejected. The
    join on event id is salted, and each id's summary is replicated only to the salts it occurs in.
    Adaptive query execution splits any partition that is still skewed.
    """
    ingest_seq = col("ingest_seq")
    salt = pmod(F.hash(ingest_seq), lit(_NUM_SALTS))
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = explode(F.filter(all_salts, lambda bit: getbit("salt_bits", bit) == 1))
    id_summaries = (
        raw.groupBy(col("event_id").alias("judged_id"))
        .agg(
            F.min(ingest_seq).alias("first_ingest_seq"),
            is_true(
                F.min(when(is_valid_event(), ingest_seq)) == F.min(ingest_seq)
            ).alias("first_is_kept"),
            count_rows().alias("copies"),
            bit_or(call_function("shiftleft", lit(1).cast("long"), salt)).alias(
                "salt_bits"
            ),
        )
        .filter((col("copies") > 1) | ~col("first_is_kept"))
        .select(
            "judged_id", "first_ingest_seq", "first_is_kept", used_salts.alias("salt")
        )
    )
    is_duplicate = ingest_seq != col("first_ingest_seq")
    reason = (
        when(is_duplicate, "duplicate")
        .when(col("user_id").isNull(), "missing_user_id")
        .when(col("event_ts").isNull(), "missing_time")
        .otherwise("invalid_time")
    )
    is_lost_valid_duplicate = (
        is_duplicate
        & col("event_id").isNotNull()
        & is_valid_event()
        & ~col("first_is_kept")
    )
    same_id = col("event_id").eqNullSafe(col("judged_id"))
    return (
        raw.join(id_summaries, same_id & (salt == col("salt")))
        .filter(is_duplicate | ~col("first_is_kept"))
        .select(
            *raw.columns,
            "first_ingest_seq",
            reason.alias("reason"),
            is_lost_valid_duplicate.alias("lost_sound_copy")
        )
    )


def last_arrival(raw: DataFrame) -> DataFrame:
    """Return one row with the latest ``received_at`` across both valid and invalid records."""
    return raw.agg(F.max("received_at").alias("received_at"))
