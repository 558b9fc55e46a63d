"""Test query plan scalability: partition skew, shuffle size, task memory and scan pruning."""

import json
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom import catalog
from tallyloom.models import likes, recommendations
from tallyloom.operators.baskets import find_frequent_pairs
from tallyloom.operators.describe import profile
from tallyloom.operators.graph.merges import relabel_edges
from tallyloom.operators.lookup import BROADCAST_BYTES_KEY
from tallyloom.operators.skew import salted_join
from tallyloom.plans.bookings.changes import version_history
from tallyloom.plans.experiments import journeys, outcomes
from tallyloom.plans.feed import content, habits
from tallyloom.plans.messenger import conversations
from tallyloom.session import using_settings
from tallyloom.sources.keyed_log import KeyedLog
from tallyloom.sources.scratch import store
from tests.support import assert_rows, day, raw_table, sample_data

ROWS = 240_000


@pytest.fixture(scope="module")
def log(spark):
    """Return a skewed event log with the columns of every log table.

    One hot key holds a third of the rows, and duplicates of one event make up another third.
    """
    df = spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 1, 1, id) AS event_id",
        "if(event_id % 3 = 0, 1, event_id DIV 20 + 2) AS user_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, event_id * 20) AS ts",
        "ts AS received_at",
        "user_id % 500 AS post_id",
        "if(event_id % 5 = 0, 'like', 'view') AS action",
        "action AS step",
        "cast(event_id AS decimal(18, 2)) AS revenue",
        "event_id AS message_id",
        "user_id AS sender_id",
        "user_id + 1 AS receiver_id",
    )
    return store(df)


def measure_shuffle_bytes(df: DataFrame) -> list[list[int]]:
    """Run a query with auto-broadcast disabled and return each shuffle's bytes per partition."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(df.sparkSession, settings):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
    shuffle_bytes = []
    nodes = [execution.executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            shuffle_bytes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return shuffle_bytes


def max_partition_share(df: DataFrame) -> float:
    shuffle_bytes = measure_shuffle_bytes(df)
    return max(map(max, shuffle_bytes)) / max(map(sum, shuffle_bytes))


@contextmanager
def task_memory(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Record the peak execution memory, in bytes, of each task run inside the block.

    The yielded list is populated from the Spark event log when the block exits.
    """
    context = spark._jsc.sc()
    jvm = spark._jvm
    peaks = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield peaks
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    peaks += (metrics["Peak Execution Memory"] for metrics in task_metrics)


def booking_history(log: DataFrame) -> DataFrame:
    changes = log.selectExpr(
        "event_id AS change_id",
        "user_id AS booking_id",
        "'update' AS change_kind",
        "TIMESTAMP_NTZ '2024-04-01' AS changed_at",
        "revenue AS nightly_rate",
    )
    bookings, empty_changes = (
        raw_table(log.sparkSession, name, [])
        for name in ("bookings", "booking_changes")
    )
    return version_history(
        bookings, empty_changes.unionByName(changes, allowMissingColumns=True)
    )


def unit_metrics(log: DataFrame) -> DataFrame:
    assignments = log.selectExpr("user_id", "'control' AS variant", "ts AS assigned_at")
    return outcomes.unit_metrics(assignments, log)


def funnel(log: DataFrame) -> DataFrame:
    assignments = log.selectExpr("user_id", "'control' AS variant", "ts AS assigned_at")
    return outcomes.funnel(assignments, log, ["view", "like"])


def engagement_with_many_posts(log: DataFrame) -> DataFrame:
    posts = log.groupBy("post_id").agg(
        F.min("ts").alias("published_at"), F.lit("a").alias("topic")
    )
    return content.engagement_by_age(log, posts)


def join_back_counts(log: DataFrame) -> DataFrame:
    return salted_join(
        log.distinct(), log.groupBy("user_id").count(), ["user_id"], "event_id"
    )


def like_features(log: DataFrame) -> DataFrame:
    pairs = log.selectExpr(
        "user_id",
        "if(user_id = 1, event_id, event_id % 2) AS post_id",
        "if(post_id % 2 = 0, NULL, post_id) AS author_id",
        "string(post_id % 3) AS topic",
        "date(ts) AS viewed_on",
        "date(ts) AS liked_on",
    ).distinct()
    rates = store(likes.compute_like_rates(pairs, lift=day("2024-02-01")))
    tables = likes.build_lift_tables(
        pairs, rates, raw_table(log.sparkSession, "user_profiles", [])
    )
    return likes.with_features(pairs, rates, *tables, "lift")


def order_lines(log: DataFrame) -> DataFrame:
    """Build order lines where every order contains product 0 (a hot key) and one other product."""
    return log.distinct().selectExpr(
        "event_id AS order_id",
        "event_id DIV 4 AS customer_id",
        "date(ts) AS order_date",
        "revenue AS amount",
        "explode(array(0, 1 + event_id DIV 8)) AS product_id",
    )


def recommended(log: DataFrame) -> DataFrame:
    return recommendations.recommend(
        order_lines(log), order_lines(log), day("2025-01-01"), k=1
    )


def basket_pairs(log: DataFrame) -> DataFrame:
    lines = order_lines(log).selectExpr("order_id AS basket", "product_id AS item")
    return find_frequent_pairs(lines, 2)


def contracted_star(log: DataFrame) -> DataFrame:
    edges = log.selectExpr("user_id AS a", "event_id AS b").distinct()
    return relabel_edges(
        edges, log.selectExpr("user_id AS vertex", "user_id DIV 2 AS group").distinct()
    )


def test_naive_window_causes_partition_skew(log):
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("ts"))
    assert max_partition_share(log.withColumn("number", row_number)) > 0.3


@pytest.mark.parametrize(
    "analysis",
    [
        habits.sessions,
        habits.retention,
        content.first_actions,
        content.attribute_likes,
        conversations.contact_pairs,
        conversations.reply_latency,
        journeys.transitions,
        booking_history,
        unit_metrics,
        funnel,
        engagement_with_many_posts,
        join_back_counts,
        like_features,
        recommended,
        basket_pairs,
        contracted_star,
    ],
)
def test_hot_keys_do_not_cause_partition_skew(spark, log, monkeypatch, analysis):
    # Skip materializing the funnel steps so that their shuffles appear in the final plan.
    monkeypatch.setattr(outcomes, "store", lambda df: df)
    with using_settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        assert max_partition_share(analysis(log)) < 0.15


def test_first_actions_shuffles_once_for_small_groups(log):
    small_groups = log.filter("event_id % 3 = 2")
    assert len(measure_shuffle_bytes(content.first_actions(small_groups))) == 1


def test_first_actions_avoids_skew_when_all_keys_are_hot(log):
    assert (
        max_partition_share(content.first_actions(log.filter("event_id % 3 != 2")))
        < 0.15
    )


def test_single_day_rebuild_prunes_other_partitions(spark, tmp_path):
    jobs = catalog.jobs()
    data_dir = tmp_path / "loaded"
    run_date = day("2024-04-03")
    jobs["app_log_ingest"](spark, sample_data("sf0.001"), str(data_dir))
    shutil.copy(f"{sample_data('sf0.001')}/user_profiles.parquet", data_dir)
    expected = jobs["app_audience_mart"](spark, str(data_dir)).filter(
        F.col("activity_date") == run_date
    )
    # Corrupt the other days' files so that reading any of them fails the test.
    for file in data_dir.glob("*/data/*/event_date=*/*.parquet"):
        if str(run_date) not in str(file):
            file.write_text("not Parquet")
    rebuilt = jobs["app_audience_mart"](spark, str(data_dir), days=[run_date])
    assert_rows(rebuilt, expected.collect())
    assert not rebuilt.isEmpty()


def test_key_lookup_reads_only_matching_files(spark, tmp_path):
    df = spark.range(0, 40 * 2**16, 2**10)
    keyed_log = KeyedLog(
        spark, str(tmp_path), df.schema, "id", DataFrame.distinct, compact_every=2
    )
    keyed_log.add(df)
    keyed_log.add(df)
    result = keyed_log.matching(spark.range(1000, 3000))
    assert_rows(result, [(1024,), (2048,)])
    assert len(list(tmp_path.glob("data/write=1-*/*/*.parquet"))) > 30
    assert len(result.inputFiles()) == 1


@pytest.mark.parametrize("row_group_bytes", [2**20, 2**30])
def test_profile_task_memory_stays_bounded_as_input_grows(
    spark, tmp_path_factory, row_group_bytes
):
    columns = {f"c{i}": F.xxhash64("id", F.lit(i)) for i in range(8)}

    def measure_peak_memory(num_rows: int) -> int:
        folder = tmp_path_factory.mktemp("profile")
        df = spark.range(num_rows, numPartitions=1).withColumns(columns).drop("id")
        df.write.option("parquet.block.size", row_group_bytes).parquet(f"{folder}/rows")
        with task_memory(spark, folder) as peaks:
            counts = profile(spark.read.parquet(f"{folder}/rows"))
            assert_rows(counts, [(name, num_rows, 0, num_rows) for name in columns])
        return max(peaks)

    single_task_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    with using_settings(spark, single_task_conf):
        assert measure_peak_memory(1_200_000) < 1.5 * measure_peak_memory(240_000)
        assert {
            name: spark.conf.get(name) for name in single_task_conf
        } == single_task_conf


def test_bitmap_distinct_count_shuffles_less_than_builtin(log):
    baseline = log.groupBy(F.to_date("ts")).agg(
        *map(F.count_distinct, ["message_id", "sender_id"])
    )
    assert 4 * max(map(sum, measure_shuffle_bytes(conversations.activity(log)))) < max(
        map(sum, measure_shuffle_bytes(baseline))
    )


@pytest.mark.parametrize(
    "name, pushed_filter, unread_column",
    [
        ("ab_mean_test", "EqualTo(step,purchase)", "received_at"),
        ("room_nights", "GreaterThanOrEqual(nights,1)", "remarks"),
        ("top_posts", "EqualTo(action,view)", "body"),
        ("repurchase_survival", "LessThanOrEqual(order_date,2024-03-31)", "amount"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_data, capsys, name, pushed_filter, unread_column
):
    catalog.jobs()[name](spark, awkward_data).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed_filter in plan and unread_column not in plan
