"""Test streaming jobs with crashes, varying micro-batch boundaries and out-of-order data."""

from collections import defaultdict
from datetime import timedelta
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom import catalog
from tallyloom.sources.versioned import COMPACT_EVERY, Batch, VersionedTable
from tallyloom.streaming.alerts import MetricAlerts
from tallyloom.streaming.engagement import FeedEngagement
from tallyloom.streaming.experiment import ExperimentMonitor
from tallyloom.streaming.messenger import MessengerActivity
from tallyloom.streaming.queries import read_stream
from tallyloom.streaming.replay import ARRIVAL_COLUMNS, await_all, with_deliveries
from tallyloom.streaming.sessions import AppSessions
from tallyloom.streaming.tallies import SeenIds
from tests.awkward import make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    day,
    frame,
    run_with_crashes,
    write_data,
)

JOBS = catalog.jobs("streaming")
SQL = catalog.get_reference_sql()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a streaming job on new input.

    Each call writes one file per table, processes all available data with a new job instance
    and returns the job's output.
    """

    def run_job(job_class, **tables):
        streams = []
        for name, rows in tables.items():
            input_dir = tmp_path / name
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            streams.append(read_stream(spark, str(input_dir), name))
        job = job_class(spark, f"{tmp_path}/out")
        await_all(job.start(*streams))
        return job.read()

    return run_job


@pytest.fixture
def passes_over_a_batch(spark, tmp_path):
    """Return a function that counts how many times a job's main query scans a micro-batch.

    The measured batch follows an earlier batch and partially overlaps it.
    """

    def count_scans(job_class, *tables):
        batch_size, start = 30_000, at("2024-01-01")
        for offset in (0, batch_size // 2):
            event_ids = range(offset, offset + batch_size)
            rows = [
                make_event(n, start + timedelta(seconds=n), user_id=n % 50)
                for n in event_ids
            ]
            for name in tables:
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(name, rows), tmp_path / name / f"{offset}.parquet"
                )
            streams = (
                read_stream(spark, f"{tmp_path}/{name}", name) for name in tables
            )
            await_all(queries := job_class(spark, f"{tmp_path}/out").start(*streams))
        rows_read = sum(progress.numInputRows for progress in queries[0].recentProgress)
        return rows_read // (batch_size * len(tables))

    return count_scans


def make_event(record_id, ts, **fields):
    ids = {"event_id": record_id, "message_id": record_id, "user_id": 1, "sender_id": 1}
    return (
        ids
        | {"action": "view", "step": "purchase", "ts": ts, "received_at": ts}
        | fields
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL])
def test_stream_recovers_from_crash_at_every_step(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    def run_job():
        return JOBS[name](spark, awkward_data, str(tmp_path), deliveries=2)

    assert_matches_sql(run_with_crashes(monkeypatch, run_job), awkward_data, SQL[name])
    assert not spark.streams.active


def test_messenger_stream_recovers_from_crashes(
    spark, awkward_data, tmp_path, monkeypatch
):
    def run_job():
        return JOBS["stream_messenger_activity"](spark, awkward_data, str(tmp_path))

    messages_by_hour = defaultdict(list)
    for message in make_edge_case_tables()["messages"]:
        messages_by_hour[
            message["ts"].replace(minute=0, second=0, microsecond=0)
        ].append(message)
    # The sketches are exact at this low cardinality.
    id_columns = ("message_id", "sender_id", "receiver_id")
    expected = [
        (
            hour,
            *(
                len({message[name] for message in messages} - {None})
                for name in id_columns
            ),
        )
        for hour, messages in messages_by_hour.items()
    ]
    assert_rows(run_with_crashes(monkeypatch, run_job), expected)


def test_engagement_deduplicates_and_quarantines_late_events(spark, deliver, tmp_path):
    event = make_event(1, "2024-01-01 10:14:59")
    late_event = make_event(2, "2024-01-01 10:00", received_at="2024-01-01 11:00:01")
    deliver(FeedEngagement, feed_actions=[event, late_event])
    deliver(
        FeedEngagement,
        feed_actions=[event, make_event(3, "2024-01-02 10:00", action="like")],
    )
    windows = deliver(FeedEngagement, feed_actions=[event])

    assert_rows(
        windows,
        [
            (at("2024-01-01 10:00"), 1, 0, 1, 0.0),
            (at("2024-01-02 10:00"), 0, 1, 1, None),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/off_time").select("event_id"), [(2,)]
    )


def test_engagement_scans_batch_once(passes_over_a_batch):
    assert passes_over_a_batch(FeedEngagement, "feed_actions") == 1


def test_seen_ids_deduplicates_on_existing_and_new_days(spark, tmp_path):
    seen_ids = SeenIds(spark, str(tmp_path))
    monday = at("2024-01-01 10:00")
    tuesday = at("2024-01-02 10:00")

    def count_new_ids(batch_id, *records):
        df = frame(spark, "window_start timestamp_ntz, id bigint", records)
        new_ids = seen_ids.add(
            df.withColumn("kind", F.lit("view")), Batch("stream", batch_id)
        )
        return new_ids.counts(views="view").drop("day")

    first_batch = [(monday, 1), (monday, 1), (monday, -1), (tuesday, None), (None, 1)]
    assert_rows(count_new_ids(0, *first_batch), [(monday, 2), (None, 1)])
    second_batch = [
        (monday, 1),
        (monday, 2),
        (monday, 64),
        (tuesday, 1),
        (tuesday, 1),
        (None, 2),
    ]
    for _ in range(2):
        assert_rows(
            count_new_ids(1, *second_batch), [(monday, 2), (tuesday, 1), (None, 1)]
        )
    assert_rows(count_new_ids(2, (monday, -1), (tuesday, 1), (tuesday, None)), [])
    assert_rows(count_new_ids(3), [])


def test_on_time_event_is_counted_when_its_file_arrives_late(deliver):
    for event_id, time in enumerate(["15:00", "15:05", "10:00"]):
        windows = deliver(
            FeedEngagement, feed_actions=[make_event(event_id, f"2024-01-01 {time}")]
        )
    expected = [(at("2024-01-01 10:00"), 1), (at("2024-01-01 15:00"), 2)]
    assert_rows(windows.select("window_start", "views"), expected)


def test_rerun_processes_only_new_rows(spark, tmp_path):
    rows = [make_event(n, f"2024-01-01 10:0{5 - n}") for n in range(4)]
    rows[0]["received_at"] = "2024-01-03"
    for num_rows in (2, 4, 4):
        data_dir = write_data(tmp_path / str(uuid4()), feed_actions=rows[:num_rows])
        windows = JOBS["stream_feed_engagement"](
            spark, data_dir, f"{tmp_path}/out", deliveries=1
        )
        assert_rows(windows.select("views"), [(num_rows - 1,)])
    assert spark.read.parquet(f"{tmp_path}/out/off_time").count() == 1


def test_table_can_be_split_into_thousands_of_deliveries(spark):
    result = (
        with_deliveries(spark.range(50_000), F.col("id"), 5000).orderBy("id").toPandas()
    )
    assert result.delivery.is_monotonic_increasing and result.delivery.nunique() == 5000


def make_streaming_tables() -> dict[str, list[dict]]:
    """Build a week of rows for every streaming source, with short-lived users and bookings."""
    timestamps = [at("2024-01-01") + timedelta(minutes=5 * n) for n in range(2016)]
    events = [
        make_event(100 * n, ts, user_id=n // 2, sender_id=n // 2)
        | {"assigned_at": ts, "variant": "control"}
        | {
            "change_id": n,
            "booking_id": n // 2,
            "change_kind": "update",
            "changed_at": ts,
        }
        | {"hotel": str(n % 50), "arrival_date": day("2024-01-01") + timedelta(n // 4)}
        for n, ts in enumerate(timestamps)
    ]
    return dict.fromkeys(ARRIVAL_COLUMNS, events)


@pytest.mark.parametrize("name", JOBS)
def test_write_amplification_stays_low_across_batches(spark, tmp_path, name):
    JOBS[name](
        spark,
        write_data(tmp_path, **make_streaming_tables()),
        f"{tmp_path}/out",
        deliveries=12,
    )

    def count_rows(files) -> int:
        return sum(
            pq.read_metadata(str(file).removeprefix("file://")).num_rows
            for file in files
        )

    tables = [versions_dir.parent for versions_dir in tmp_path.glob("out/**/versions")]
    rows_written = sum(count_rows(table.glob("data/**/*.parquet")) for table in tables)
    live_rows = sum(
        count_rows(VersionedTable(spark, str(table)).read().inputFiles())
        for table in tables
    )
    assert 1000 < live_rows <= rows_written < 1.5 * live_rows


def test_same_day_batches_are_compacted_without_changing_results(spark, tmp_path):
    rows = [
        make_event(n, at("2024-01-01") + timedelta(minutes=n))
        for n in range(COMPACT_EVERY + 2)
    ]
    data_dir = write_data(tmp_path, feed_actions=rows)
    sessions = JOBS["stream_app_sessions"](
        spark, data_dir, f"{tmp_path}/out", deliveries=40
    )
    assert_rows(sessions, [(1, rows[0]["ts"], rows[-1]["ts"], len(rows), 0)])
    for table in ("seen", "sessions"):
        assert (
            len(VersionedTable(spark, f"{tmp_path}/out/{table}").read().inputFiles())
            == 3
        )


def test_running_query_processes_new_files_and_compacts(spark, tmp_path):
    table_names = ("assignments", "site_events")
    for name in table_names:
        (tmp_path / name).mkdir()
    monitor = ExperimentMonitor(spark, f"{tmp_path}/out", compact_every=2)
    streams = (read_stream(spark, f"{tmp_path}/{name}", name) for name in table_names)
    (query,) = monitor.start(*streams, {"processingTime": "0 seconds"})

    def ingest_row(name, row):
        pq.write_table(arrow_table(name, [row]), staging_file := tmp_path / "draft")
        staging_file.rename(tmp_path / name / f"{uuid4()}.parquet")
        query.processAllAvailable()
        return monitor.read().select("users", "conversions", "revenue")

    try:
        assignment = {"user_id": 1, "variant": "control", "assigned_at": "2024-03-06"}
        assert_rows(ingest_row("assignments", assignment), [(1, 0, 0)])
        assert_rows(
            ingest_row("site_events", make_event(1, "2024-03-06", revenue=5)),
            [(1, 1, 5)],
        )
        assert_rows(
            ingest_row("site_events", make_event(2, "2024-03-06", revenue=2)),
            [(1, 1, 7)],
        )
    finally:
        query.stop()


def test_late_message_merges_sessions_across_midnight(deliver):
    views = [make_event(1, "2024-01-01 23:20"), make_event(2, "2024-01-02 00:20")]
    assert deliver(AppSessions, feed_actions=views, messages=[]).count() == 2
    late_message = make_event(1, "2024-01-01 23:50", received_at="2024-01-02 23:50")
    sessions = deliver(AppSessions, feed_actions=views, messages=[late_message])
    assert_rows(sessions, [(1, at("2024-01-01 23:20"), at("2024-01-02 00:20"), 2, 1)])


def test_sessions_scan_batch_twice_without_leaking_cached_rdds(
    spark, passes_over_a_batch
):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert passes_over_a_batch(AppSessions, "feed_actions", "messages") == 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_sessions_ignore_duplicates_and_null_user_or_timestamp(
    spark, deliver, tmp_path
):
    early_ts = at("2024-01-01 10:00")
    late_ts = at("2024-01-05 10:00")
    # Rows with the same ID but different values are not duplicates, so both are counted.
    valid_events = [
        make_event(1, early_ts),
        make_event(1, early_ts, user_id=3),
        make_event(2, late_ts, user_id=2, action=None),
    ]
    invalid_events = [make_event(3, early_ts, user_id=None), make_event(4, None)]
    early_sessions = [(1, early_ts, early_ts, 1, 0), (3, early_ts, early_ts, 1, 0)]
    for batch in (
        valid_events + valid_events + invalid_events,
        valid_events,
        invalid_events,
    ):
        sessions = deliver(AppSessions, feed_actions=batch, messages=[])
        assert_rows(sessions, [*early_sessions, (2, late_ts, late_ts, 1, 0)])

    reply = make_event(2, late_ts + timedelta(minutes=30), sender_id=2)
    sessions = deliver(AppSessions, feed_actions=valid_events, messages=[reply, reply])
    assert_rows(sessions, [*early_sessions, (2, late_ts, reply["ts"], 1, 1)])
    assert VersionedTable(spark, f"{tmp_path}/out/sessions").read().count() == 5


def test_late_event_retracts_alert(deliver):
    *history, late_event = (
        make_event(n, at("2024-01-01 12:00") + timedelta(days=n)) for n in range(8)
    )
    alerts = deliver(
        MetricAlerts,
        feed_actions=[*history, make_event(9, "2024-01-08 13:00", action=None)],
    )
    assert_rows(alerts, [("views", at("2024-01-08 12:00"), 0, 1.0, 1.0, "low")])
    assert_rows(deliver(MetricAlerts, feed_actions=[late_event, *history]), [])


def test_late_assignments_update_cohort_and_exclude_conflicting_user(deliver):
    def assign_user(variant, assigned_at):
        row = {"user_id": 1, "variant": variant, "assigned_at": assigned_at}
        return deliver(ExperimentMonitor, assignments=[row], site_events=[])

    deliver(
        ExperimentMonitor,
        assignments=[],
        site_events=[make_event(1, "2024-03-06 09:00", revenue=5)],
    )
    assert_rows(
        assign_user("control", "2024-03-06"), [("control", day("2024-03-06"), 1, 1, 5)]
    )
    assert_rows(
        assign_user("control", "2024-03-05"), [("control", day("2024-03-05"), 1, 0, 0)]
    )
    assert_rows(assign_user("treatment", "2024-03-07"), [])


def test_high_volume_hour_has_exact_message_count_and_approximate_sender_count(deliver):
    messages = [
        make_event(n, "2024-01-01 10:30", sender_id=n // 2) for n in range(40_000)
    ]
    Random(5).shuffle(messages)
    deliver(MessengerActivity, messages=messages[:25_000])
    (hourly_counts,) = deliver(MessengerActivity, messages=messages[15_000:]).collect()
    assert (hourly_counts.messages, hourly_counts.receivers) == (40_000, 0)
    assert hourly_counts.senders == pytest.approx(20_000, rel=0.03)
