"""Chat logs as training text, without the snapshots that a longer conversation contains.

A service that logs every request stores a conversation again after each turn. Training on all of
those snapshots would repeat the opening turns many times. Only built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    max_by,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from waymark.llm.joins import lookup_join
from waymark.operators.running import with_range_slices, with_running_sums
from waymark.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"
# The order of messages that share a turn number. Other roles follow.
ROLE_ORDER = ("system", "user", "assistant")
_KEY, _ORDER = "conversation", "place"


@dataclass(frozen=True)
class ChatTemplate:
    """A message becomes ``before_role + role + after_role + text + end + separator``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def format_conversations(
    log: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Render the conversations of ``(conv_id, turn, role, text)`` that begin no longer one.

    Returns ``conv_id``, ``part``, the conversation's ``n_turns`` and ``n_copies``, ``text``, and
    ``loss_spans``: the half-open ranges of code points that hold a trained role's text and end
    mark. A conversation is one row, with part 0, unless it exceeds ``turns_per_part``; then it
    goes on in parts 1, 2, ..., whose texts add up to the whole, and no task ever holds all of it.

    Conversations are compared by their sequence of roles and texts, whatever the turn numbers. Of
    equal ones the smallest id stays. A repeated row counts once. Messages with the same turn
    number go by ``ROLE_ORDER`` and then by digest, and those without one come last. A null role is
    ``unknown``, a null text is empty, and rows without an id form one conversation. Other columns
    are ignored, no text is cut, and an empty log gives no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    messages = _normalize_messages(log)
    places = messages.select(_KEY, _ORDER)
    key = [_KEY]
    long = materialize(
        places.groupBy(_KEY).count().filter(col("count") > turns_per_part)
    )
    ordinary = (
        lookup_join(places, long, key, _ORDER, "left_anti").repartition(_KEY).distinct()
    )
    prefixes = _compute_prefix_hashes(ordinary, _with_window_sums)
    parted = messages.withColumn("part", lit(0).cast("long"))
    if not long.isEmpty():
        sliced = with_range_slices(
            lookup_join(places, long, key, _ORDER, "left_semi").distinct(), _KEY, _ORDER
        )
        of_long = materialize(_compute_prefix_hashes(sliced, with_running_sums))
        prefixes = prefixes.unionByName(of_long)
        part = floor((col("position") - 1) / turns_per_part)
        parts = of_long.select(_KEY, _ORDER, part.alias("part"))
        parted = lookup_join(messages, parts, [_KEY, _ORDER], _ORDER, "left").fillna(
            {"part": 0}
        )

    last_part = floor((col("n_turns") - 1) / turns_per_part)
    kept_parts = _find_maximal_conversations(prefixes).withColumn(
        "part", explode(sequence(lit(0), last_part))
    )
    in_order = sort_array(collect_set(struct("place", "role", "text")))
    return (
        parted.join(kept_parts, ["conversation", "part"])
        .groupBy("conversation", "part", "n_turns", "n_copies")
        .agg(in_order.alias("messages"))
        .select(
            "conversation.conv_id",
            "part",
            "n_turns",
            "n_copies",
            _render_messages(col("messages"), template).alias("text"),
            _compute_loss_spans(col("messages"), template).alias("loss_spans"),
        )
    )


def _normalize_messages(log: DataFrame) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    place = struct(
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        (-array_position(lit(list(reversed(ROLE_ORDER))), role)).alias("role_order"),
        sha2(concat_ws(":", length(role), role, text), 256)
        .substr(1, 32)
        .alias("digest"),
    )
    return log.select(
        struct(col("conv_id").isNull().alias("lacks_id"), "conv_id").alias(
            "conversation"
        ),
        place.alias("place"),
        role.alias("role"),
        text.alias("text"),
    )


def _with_window_sums(
    rows: DataFrame, key: str, order: str, **terms: Column
) -> DataFrame:
    so_far = (
        Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(term).over(so_far) for name, term in terms.items()}
    )


def _compute_prefix_hashes(
    places: DataFrame, with_sums: Callable[..., DataFrame]
) -> DataFrame:
    """Each message's ``position`` and the hashes of the turns ``before`` and ``through`` it.

    The hash rolls by addition, in two lanes of 64 bits. Each term covers a message together with
    its position, so order counts, and yet a long conversation can be summed in several tasks.
    """
    terms = {
        lane: xxhash64(lit(lane), "position", "place.digest").cast("decimal(20,0)")
        for lane in ("high", "low")
    }
    before = [
        (col(lane) - terms[lane]).cast("decimal(38,0)").alias(lane) for lane in terms
    ]
    through = [col(lane).cast("decimal(38,0)").alias(lane) for lane in terms]
    numbered = with_sums(places, _KEY, _ORDER, position=lit(1))
    return with_sums(numbered, _KEY, _ORDER, **terms).select(
        _KEY,
        _ORDER,
        "position",
        struct(*before).alias("before"),
        struct(*through).alias("through"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    # Both sides of the anti-join are distinct, so a common opening or conversation is one row.
    continued = prefixes.select(col("before").alias("whole")).distinct()
    return (
        prefixes.groupBy("conversation")
        .agg(
            F.max("position").alias("n_turns"),
            max_by("through", "position").alias("whole"),
        )
        .groupBy("whole")
        .agg(
            F.min("conversation").alias("conversation"),
            F.max("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
        .join(continued, "whole", "left_anti")
        .drop("whole")
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), message["role"], lit(template.after_role))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    closing = lit(template.end + template.separator)
    turns = transform(
        messages, lambda m: concat(_render_header(m, template), m["text"], closing)
    )
    return array_join(turns, "")


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, message: Column) -> Column:
        start = state["length"] + length(_render_header(message, template))
        end = start + length(message["text"]) + len(template.end)
        extended = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        trained = message["role"].isin(*template.trained_roles)
        return struct(
            (end + len(template.separator)).alias("length"),
            when(trained, extended).otherwise(state["spans"]).alias("spans"),
        )

    no_spans = array().cast("array<struct<start:int,end:int>>")
    empty = struct(lit(0).alias("length"), no_spans.alias("spans"))
    return aggregate(messages, empty, advance, lambda state: state["spans"])
