"""Tests for jobs that write data: outputs, reruns, incremental loads and crash recovery."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tallyloom import catalog
from tallyloom.plans.app.ingest import load_log
from tallyloom.plans.app.mart import rebuild_mart
from tallyloom.plans.app.refresh import DailyActivity
from tallyloom.plans.bookings.changes import BookingTable
from tallyloom.plans.bookings.ingest import load_exports
from tallyloom.sources.tables import SchemaMismatch, load, load_all
from tallyloom.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    raw_table,
    collect_sorted_rows,
    run_with_crashes,
    sample_data,
    write_data,
)

JOBS = catalog.jobs()
SQL = catalog.get_reference_sql()


@pytest.mark.filterwarnings("ignore:erased ids may remain")
@pytest.mark.parametrize(
    "name",
    [
        "booking_export_ingest",
        "app_daily_refresh",
        "booking_changes_merge",
        "erased_user_purge",
    ],
)
def test_load_recovers_from_crash_at_every_step(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    result = run_with_crashes(
        monkeypatch, lambda: JOBS[name](spark, awkward_data, str(tmp_path))
    )
    assert_matches_sql(result, awkward_data, SQL[name])

    files = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(
        JOBS[name](spark, awkward_data, str(tmp_path))
    ) == collect_sorted_rows(result)
    assert set(tmp_path.rglob("*")) == files


def test_log_is_ingested_exactly_once_across_overlapping_loads(
    spark, awkward_data, tmp_path, monkeypatch
):
    lines = load(spark, awkward_data, "app_log")
    load_log(lines.filter("line_id < 100"), str(tmp_path))
    run_with_crashes(
        monkeypatch, lambda: load_log(lines.filter("line_id >= 50"), str(tmp_path))
    )
    result = load_log(lines, str(tmp_path))
    assert_matches_sql(result, awkward_data, SQL["app_log_ingest"])

    feed, messages, quarantine = (
        VersionedTable(spark, f"{tmp_path}/{name}").read()
        for name in ("feed_actions", "messages", "quarantine")
    )
    events = result.selectExpr("event_id", "user_id", "target_id", "date(ts)", "kind")
    assert_rows(
        feed.select("event_id", "user_id", "post_id", "event_date", "action"),
        events.filter("kind != 'message'").collect(),
    )
    assert_rows(
        messages.selectExpr(
            "message_id", "sender_id", "receiver_id", "event_date", "'message'"
        ),
        events.filter("kind = 'message'").collect(),
    )
    rejected = result.filter("status NOT IN ('loaded', 'repeat')").join(
        lines, "line_id"
    )
    assert_rows(quarantine, rejected.select(quarantine.columns).collect())


def test_duplicate_json_keys_use_the_last_value(spark, tmp_path):
    raw_line = """{"event_id": 1, "kind": "view", "kind": "like", "user_id": 2, "target_id": 3,
        "ts": "2024-04-01T10:00:00", "client": {"os": "web", "os": "ios"}}"""
    line = {"line_id": 1, "received_at": "2024-04-01", "raw_line": raw_line}
    result = load_log(raw_table(spark, "app_log", [line]), str(tmp_path))
    assert_rows(result.select("status", "kind", "os"), [("loaded", "like", "ios")])


def test_upserted_booking_is_removed_from_old_year_partition(spark, tmp_path):
    def ingest_line(line_id, raw_line):
        line = {"line_id": line_id, "file_name": "a.csv", "raw_line": raw_line}
        return load_exports(raw_table(spark, "booking_export", [line]), str(tmp_path))

    ingest_line(2, "7,1,city,,direct,2023-01-01,2023-12-31,2,80,0")
    ingest_line(3, "7,1,city,,direct,2023-01-01,2024-01-01,2,80,0")
    ingest_line(1, "7,1,city,,direct,2023-01-01,2022-01-01,2,80,0")
    statuses = ingest_line(4, "7,cut").select("line_id", "status")
    assert_rows(
        statuses,
        [(1, "superseded"), (2, "superseded"), (3, "loaded"), (4, "bad_shape")],
    )
    assert VersionedTable(spark, f"{tmp_path}/bookings").partitions() == {2024}
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows(quarantine, [(4, "a.csv", "bad_shape", "7,cut")])


def test_reports_run_on_ingest_output_directory(spark, tmp_path):
    data_dir = sample_data("sf0.001")
    loaded = JOBS["app_log_ingest"](spark, data_dir, f"{tmp_path}/app").filter(
        "status = 'loaded'"
    )
    report = JOBS["app_daily_report"](spark, f"{tmp_path}/app")
    assert_rows(report.selectExpr("sum(views + likes + messages)"), [(loaded.count(),)])

    records = JOBS["booking_export_ingest"](spark, data_dir, f"{tmp_path}/hotels")
    report = JOBS["hotel_booking_report"](spark, f"{tmp_path}/hotels")
    loaded = records.filter("status = 'loaded'")
    assert_rows(report.selectExpr("sum(bookings + rejected)"), [(loaded.count(),)])


def test_downstream_jobs_read_current_state_of_merged_bookings(spark, tmp_path):
    merged = JOBS["booking_changes_merge"](spark, sample_data("sf0.01"), str(tmp_path))
    expected = merged.drop("last_change_id")
    assert_rows(
        load(spark, str(tmp_path), "bookings").select(expected.columns),
        expected.collect(),
    )
    total_bookings = JOBS["cancellation_rate"](spark, str(tmp_path)).selectExpr(
        "sum(bookings)"
    )
    assert_rows(total_bookings, [(merged.count(),)])


def test_late_arriving_change_with_lower_id_is_merged(spark, tmp_path):
    def merge_changes(*change_ids, bookings=()):
        change = {"change_kind": "insert", "changed_at": "2024-04-01"}
        changes = [change | {"change_id": n, "booking_id": n} for n in change_ids]
        data_dir = write_data(
            tmp_path / str(uuid4()), booking_changes=changes, bookings=bookings
        )
        return JOBS["booking_changes_merge"](spark, data_dir, f"{tmp_path}/out")

    merge_changes(1, 9)
    assert_rows(merge_changes(1, 5, 9).select("booking_id"), [(1,), (5,), (9,)])
    with pytest.raises(FileExistsError, match="other rows"):
        merge_changes(1, 5, 9, bookings=[{"booking_id": 2}])


def test_new_load_with_same_row_count_is_ingested(spark, tmp_path):
    view = {
        "user_id": 1,
        "action": "view",
        "ts": "2024-01-05",
        "received_at": "2024-01-05",
    }
    for first_id in (1, 3):
        feed = [view | {"event_id": n} for n in (first_id, first_id + 1)]
        data_dir = write_data(tmp_path / str(first_id), feed_actions=feed)
        result = JOBS["app_daily_refresh"](spark, data_dir, f"{tmp_path}/out")
    assert_rows(result.select("views"), [(4,)])


def test_purge_removes_erased_ids_from_disk_and_preserves_other_partitions(
    spark, tmp_path
):
    def make_message(message_id, sender, receiver, ts):
        ids = {"message_id": message_id, "sender_id": sender, "receiver_id": receiver}
        return ids | {"ts": ts, "received_at": ts}

    def purge(*retained_users):
        profiles = [{"user_id": user} for user in retained_users]
        data_dir = write_data(
            tmp_path / str(uuid4()), messages=messages, user_profiles=profiles
        )
        return JOBS["erased_user_purge"](spark, data_dir, f"{tmp_path}/out").drop(
            "table_name"
        )

    messages = [make_message(1, 1, 9, "2024-01-01")] * 2 + [
        make_message(2, 9, 9, "2024-01-02")
    ]
    messages += [
        make_message(3, 1, None, "2024-01-03"),
        make_message(4, 2, 1, "2024-01-04"),
    ]
    counts = [(2, 0, 2, 2, 1), (1, 1, 0, 0, 1), (1, 0, 0, 1, 0), (1, 0, 0, 1, 0)]
    assert_rows(
        purge(1, 2), [(day(f"2024-01-0{n + 1}"), *row) for n, row in enumerate(counts)]
    )
    on_disk = spark.read.parquet(f"{tmp_path}/out/messages/data").select(
        "sender_id", "receiver_id"
    )
    assert_rows(on_disk, [(1, None)] * 3 + [(2, 1)])

    files_before = set(on_disk.inputFiles())
    with pytest.warns(UserWarning, match="event_date=2024-01-04"):
        purge(1)
    files_after = set(load(spark, f"{tmp_path}/out", "messages").inputFiles())
    assert files_after == {file for file in files_before if "2024-01-04" not in file}


def test_product_catalog_corrections_are_idempotent(spark, awkward_data, tmp_path):
    first_run = JOBS["product_catalog"](spark, awkward_data, str(tmp_path))
    second_run = JOBS["product_catalog"](spark, str(tmp_path))
    assert_rows(second_run, first_run.withColumn("corrected_lines", F.lit(0)).collect())
    before, after = (
        load(spark, path, "purchase_items") for path in (awkward_data, tmp_path)
    )
    assert_rows(
        after.filter("product_id IS NULL"),
        before.filter("product_id IS NULL").collect(),
    )


def test_overlapping_loads_deduplicate_and_preserve_other_partitions(
    spark, awkward_data, tmp_path
):
    feed, messages = load_all(spark, awkward_data, "feed_actions", "messages")
    table = DailyActivity(spark, str(tmp_path))
    table.apply("first", feed.filter("event_id % 3 != 0"), messages)
    table.apply("second", feed.filter("event_id % 3 != 1"), messages.limit(0))
    files_before = set(table.read().inputFiles())
    table.apply("late", feed.filter("date(ts) = '2024-02-01'"), messages.limit(0))

    assert table.finished_loads() == ["first", "second", "late"]
    assert_matches_sql(table.read(), awkward_data, SQL["app_daily_refresh"])
    changed_files = files_before ^ set(table.read().inputFiles())
    assert changed_files and all(
        "activity_date=2024-02-01" in file for file in changed_files
    )


def test_mart_rerun_overwrites_only_requested_dates(spark, awkward_data, tmp_path):
    feed, messages, profiles = load_all(
        spark, awkward_data, "feed_actions", "messages", "user_profiles"
    )
    before = rebuild_mart(feed, messages, profiles, str(tmp_path))
    corrected_day, empty_day = days = [day("2024-01-30"), day("2024-01-31")]
    likes_only = feed.filter("action = 'like'").filter(F.to_date("ts") != empty_day)
    after = rebuild_mart(likes_only, messages.limit(0), profiles, str(tmp_path), days)

    is_rebuilt = F.col("activity_date").isin(days)
    assert collect_sorted_rows(after.filter(~is_rebuilt)) == collect_sorted_rows(
        before.filter(~is_rebuilt)
    )
    assert_rows(
        after.filter(is_rebuilt).groupBy("activity_date").sum("views"),
        [(corrected_day, 0)],
    )


def test_change_merge_is_independent_of_batch_order_and_compaction(
    spark, awkward_data, tmp_path
):
    bookings, changes = load_all(spark, awkward_data, "bookings", "booking_changes")
    table = BookingTable(spark, str(tmp_path), compact_every=2)
    table.start(bookings)
    for batch_filter in (
        "changed_at >= '2024-02-01'",
        "change_id % 2 = 0",
        "change_id % 2 != 0",
    ):
        table.apply(changes.filter(batch_filter))
    table.apply(changes.filter("changed_at < '2024-01-31'"))
    assert_matches_sql(table.read(), awkward_data, SQL["booking_changes_merge"])


@pytest.mark.parametrize(
    "name, output",
    [
        ("app_daily_report", "report"),
        ("hotel_booking_report", "report"),
        ("purchase_reconciliation", "quarantine"),
        ("purchase_rfm_segments", "customers"),
        ("site_ab_readout", "readout"),
        ("table_round_trip", "json"),
        ("cancellation_model", "model"),
        ("customer_clusters", "scaling"),
    ],
)
def test_job_writes_nothing_if_an_output_exists(
    spark, awkward_data, tmp_path, name, output
):
    (tmp_path / output).mkdir()
    with pytest.raises(FileExistsError):
        JOBS[name](spark, awkward_data, str(tmp_path))
    assert list(tmp_path.rglob("*")) == [tmp_path / output]


@pytest.mark.parametrize(
    "name, table",
    [
        ("app_daily_report", "messages"),
        ("hotel_booking_report", "bookings"),
        ("purchase_reconciliation", "purchase_items"),
        ("purchase_rfm_segments", "purchases"),
        ("site_ab_readout", "site_events"),
    ],
)
def test_report_raises_on_input_schema_mismatch(spark, tmp_path, name, table):
    with pytest.raises(SchemaMismatch, match=table):
        JOBS[name](spark, write_data(tmp_path, **{table: [{}]}))


def test_hotel_report_quarantines_invalid_rows_with_the_failed_rule(spark, tmp_path):
    valid = {"hotel": "h", "booked_on": "2024-01-01", "arrival_date": "2024-01-01"}
    valid |= {"nights": 1, "nightly_rate": 0, "is_canceled": False}
    overrides = [
        {},
        {"nights": None},
        {"nightly_rate": "-0.01"},
        {"booked_on": "2024-01-02"},
    ]
    bookings = [
        valid | override | {"booking_id": n} for n, override in enumerate(overrides)
    ]
    JOBS["hotel_booking_report"](
        spark, write_data(tmp_path, bookings=bookings), str(tmp_path)
    )

    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "booking_id", "broken_rule"
    )
    assert_rows(
        quarantine,
        enumerate(["at_least_one_night", "rate_not_negative", "booked_by_arrival"], 1),
    )
    assert (tmp_path / "report" / "arrival_year=2024").is_dir()


def test_ab_readout_records_user_exclusion_reasons(spark, tmp_path):
    pairs = [
        (1, "control"),
        (1, "treatment"),
        (2, "preview"),
        (3, "control"),
        (3, "control"),
    ]
    assignments = [
        {"user_id": user, "variant": variant, "assigned_at": "2024-03-04"}
        for user, variant in pairs
    ]
    JOBS["site_ab_readout"](
        spark, write_data(tmp_path, assignments=assignments), str(tmp_path)
    )

    excluded = spark.read.parquet(f"{tmp_path}/excluded_users")
    assert_rows(excluded, [(1, "several_variants"), (2, "unknown_variant")])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/units").select("user_id", "converted"),
        [(3, False)],
    )


def test_sub_cent_rfm_thresholds_are_written_and_applied_without_rounding(
    spark, tmp_path
):
    orders = [
        {"order_id": n, "customer_id": n, "order_date": "2024-03-31", "amount": amount}
        for n, amount in enumerate(["1.00", "1.01"])
    ]
    scored = JOBS["purchase_rfm_segments"](
        spark, write_data(tmp_path, purchases=orders), str(tmp_path)
    )
    assert_rows(scored.select("customer_id", "rfm_segment"), [(0, "511"), (1, "515")])
    thresholds = spark.read.parquet(f"{tmp_path}/cuts")
    assert thresholds.count() == 12
    spend_thresholds = thresholds.filter("measure = 'spend'").selectExpr(
        "string(value)"
    )
    assert_rows(spend_thresholds, [("1.002",), ("1.004",), ("1.006",), ("1.008",)])
