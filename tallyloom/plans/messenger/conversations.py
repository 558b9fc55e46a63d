"""Message activity, contact pairs and reply latency. Duplicate messages are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.functions.periods import Grain, micros_between, period_start
from tallyloom.operators.dedupe import drop_duplicates_by_id
from tallyloom.operators.distinct import (
    TIME_SPAN_AGGREGATES,
    count_distinct_events,
    count_distinct_ids,
)
from tallyloom.operators.ordered import fold_ordered, lowest


def activity(messages: DataFrame, grain: Grain = "day") -> DataFrame:
    """Count distinct messages, senders and receivers per period, including self-messages."""
    period = period_start("ts", grain).alias("activity_date")
    counts = count_distinct_ids(
        messages,
        [period],
        messages="message_id",
        senders="sender_id",
        receivers="receiver_id",
    )
    return counts.withColumn("messages_per_sender", ratio("messages", "senders"))


def with_user_pair(messages: DataFrame) -> DataFrame:
    """Drop self-messages and add the pair key ``user_a < user_b`` and direction flag ``from_a``."""
    return messages.filter("sender_id != receiver_id").selectExpr(
        "*",
        "least(sender_id, receiver_id) AS user_a",
        "greatest(sender_id, receiver_id) AS user_b",
        "sender_id < receiver_id AS from_a",
    )


def contact_pairs(messages: DataFrame) -> DataFrame:
    """Return each pair's message counts by direction, mutual flag and first and last timestamps."""
    pair_keys = ["user_a", "user_b"]
    direction_filters = {"a_to_b": "from_a", "b_to_a": "NOT from_a"}
    counts = count_distinct_events(
        with_user_pair(messages),
        "message_id",
        pair_keys,
        direction_filters,
        TIME_SPAN_AGGREGATES,
    )
    is_mutual = "a_to_b > 0 AND b_to_a > 0 AS is_mutual"
    return counts.selectExpr(
        *pair_keys, *direction_filters, is_mutual, *TIME_SPAN_AGGREGATES
    )


def reply_latency(messages: DataFrame) -> DataFrame:
    """Match each message to the next one in the opposite direction and compute the latency.

    Messages are ordered by timestamp, then message id. Self-messages are excluded.
    """
    next_message_folds = {
        "next_from_a": lowest(F.expr("if(from_a, struct(ts, message_id), NULL)")),
        "next_from_b": lowest(F.expr("if(from_a, NULL, struct(ts, message_id))")),
    }
    with_next_messages = fold_ordered(
        with_user_pair(
            drop_duplicates_by_id(
                messages, "message_id", "sender_id", "receiver_id", "ts"
            )
        ),
        keys=["user_a", "user_b"],
        order=["ts", "message_id"],
        after=next_message_folds,
    )
    return with_next_messages.withColumn(
        "reply", F.expr("if(from_a, next_from_b, next_from_a)")
    ).select(
        "message_id",
        "sender_id",
        "receiver_id",
        "ts",
        F.col("reply.message_id").alias("reply_id"),
        micros_between("ts", "reply.ts").alias("latency_us"),
    )
