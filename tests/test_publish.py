"""Publishing: atomic window restatement, append, merge, delete, export."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows, spark_rows
from tests.factories import T0, ts
from wattscore.config import RunWindow
from wattscore.plans.event_log import EventLog
from wattscore.plans.publish import CommitConflict, ReportTable, export_by_day, restatement_diff
from wattscore.sources.schemas import REPORT, REPORT_COLUMNS


def report_rows(spark, rows):
    """Report rows from (group_id, ts, provider_id, forecast_type, metered) with other measures 1.0."""
    full = [(g, t, p, f, m) + (1.0,) * (len(REPORT_COLUMNS) - 5) for g, t, p, f, m in rows]
    return spark.createDataFrame(full, REPORT)


def test_restate_window_keeps_outside_and_edges(spark, scratch):
    table = ReportTable(spark, scratch)
    old = [(1, T0 - timedelta(days=1), 1, 3, 1.0), (1, T0, 1, 3, 2.0), (1, T0 + timedelta(hours=5), 1, 3, 3.0),
           (1, T0 + timedelta(hours=23), 1, 3, 4.0), (1, T0 + timedelta(days=2), 1, 3, 5.0),
           (1, T0 + timedelta(days=2), 1, 3, 5.0)]
    table.overwrite(report_rows(spark, old))
    new = report_rows(spark, [(1, T0 + timedelta(hours=6), 1, 3, 9.0)])
    start, end = T0, T0 + timedelta(hours=22)
    table.restate_window(new, start, end)
    got = sorted((r["ts"], r["metered"]) for r in table.read().collect())
    assert got == sorted([(T0 - timedelta(days=1), 1.0), (T0 + timedelta(hours=6), 9.0),
                          (T0 + timedelta(hours=23), 4.0), (T0 + timedelta(days=2), 5.0),
                          (T0 + timedelta(days=2), 5.0)])
    # Restating again with the same rows changes nothing.
    before = spark_rows(table.read())
    table.restate_window(new, start, end)
    assert not diff_rows(spark_rows(table.read()), before)


def test_unfinished_run_is_invisible_and_rerun_is_clean(spark, scratch):
    table = ReportTable(spark, scratch)
    table.overwrite(report_rows(spark, [(1, T0, 1, 3, 1.0)]))
    new = report_rows(spark, [(1, T0, 1, 3, 2.0), (2, T0, 1, 3, 3.0)])
    table.stage_window(new, T0, T0)  # stopped before its commit
    assert sorted(r["metered"] for r in table.read().collect()) == [1.0]
    table.restate_window(new, T0, T0)
    table.restate_window(new, T0, T0)  # a restart after the commit
    assert sorted(r["metered"] for r in table.read().collect()) == [2.0, 3.0]


def test_append_upsert_delete(spark, scratch):
    table = ReportTable(spark, scratch + "/t")
    base = [(1, T0, 1, 3, 1.0), (1, T0, 1, 3, 1.5), (2, T0, 1, 3, 2.0), (3, T0 + timedelta(days=3), 1, 3, 3.0)]
    table.overwrite(report_rows(spark, base))
    table.append(report_rows(spark, [(4, T0, 1, 3, 4.0)]))
    assert table.read().count() == 5
    fresh = report_rows(spark, [(1, T0, 1, 3, 7.0), (1, T0, 1, 3, 7.5), (5, T0, 1, 3, 5.0)])
    table.upsert_by_key(fresh)
    table.upsert_by_key(fresh)  # idempotent
    got = sorted((r["group_id"], r["metered"]) for r in table.read().collect())
    assert got == [(1, 7.0), (1, 7.5), (2, 2.0), (3, 3.0), (4, 4.0), (5, 5.0)]
    table.delete_window(T0, T0 + timedelta(days=1))
    assert sorted(r["group_id"] for r in table.read().collect()) == [3]
    assert table.manifest()["version"] == 4


def test_export_by_day_replaces_only_rewritten_days(spark, scratch):
    path = scratch + "/export"
    export_by_day(report_rows(spark, [(1, T0, 1, 3, 1.0), (1, T0 + timedelta(days=1), 1, 3, 2.0)]), path)
    export_by_day(report_rows(spark, [(1, T0 + timedelta(hours=3), 1, 3, 3.0)]), path)
    got = sorted((str(r["day"]), r["metered"]) for r in spark.read.parquet(path).collect())
    assert got == [("2024-01-10", 3.0), ("2024-01-11", 2.0)]


def test_restatement_diff(spark):
    old = report_rows(spark, [(1, T0, 1, 3, 1.0), (2, T0, 1, 3, 2.0), (3, T0, 1, 3, 3.0), (4, T0, 1, 3, None)])
    new = report_rows(spark, [(1, T0, 1, 3, 1.0), (2, T0, 1, 3, 2.5), (5, T0, 1, 3, 5.0), (4, T0, 1, 3, None)])
    got = {r["group_id"]: r["change"] for r in restatement_diff(old, new, T0, T0).collect()}
    assert got == {1: "same", 2: "changed", 3: "removed", 4: "same", 5: "added"}


def test_event_log_merge_is_idempotent(spark, scratch):
    from tests.factories import events
    rows = [(i, 50, float(i), T0, T0, None, None, None, T0) for i in range(10)]
    log = EventLog(spark, scratch, ids_per_partition=3)
    log.overwrite(events(spark, rows[:6]))
    batch = events(spark, [(i, 50, float(i) + 0.5, T0, T0, None, None, None, T0) for i in range(4, 10)])
    log.merge_batch(batch)
    log.merge_batch(batch)
    got = sorted((r["event_id"], r["value"]) for r in log.read().collect())
    assert got == [(i, float(i)) for i in range(4)] + [(i, float(i) + 0.5) for i in range(4, 10)]
    # The first range of ids holds none of the batch and keeps its files.
    parts = log.manifest()["parts"]
    assert sorted(parts) == ["0", "1", "2", "3"] and parts["0"] != parts["1"]


def test_small_partitions_have_one_file(spark, scratch):
    table = ReportTable(spark, scratch)
    rows = [(g, T0 + timedelta(days=g % 3), 1, 3, 1.0) for g in range(60)]
    table.overwrite(report_rows(spark, rows).repartition(6))
    files = table.read().select(F.input_file_name().alias("f"), F.to_date("ts").alias("day")).distinct()
    assert files.count() == 3


def test_load_stamp_marks_new_rows_only(spark, scratch):
    ReportTable(spark, scratch).overwrite(report_rows(spark, [(1, T0, 1, 3, 1.0), (2, T0 + timedelta(hours=2), 1, 3, 2.0)]))
    table = ReportTable(spark, scratch, stamped=True)
    table.restate_window(report_rows(spark, [(1, T0, 1, 3, 3.0), (4, T0, 1, 3, 4.0)]), T0, T0)
    got = {r.metered: r.inserted_ts for r in table.read().collect()}
    assert set(got) == {2.0, 3.0, 4.0} and got[2.0] is None and got[3.0] == got[4.0] is not None


def test_commit_survives_a_stop_and_keeps_other_commits(spark, scratch, monkeypatch):
    table = ReportTable(spark, scratch)
    table.overwrite(report_rows(spark, [(1, T0, 1, 3, 1.0)]))
    new = report_rows(spark, [(1, T0, 1, 3, 2.0)])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(ReportTable, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.restate_window(new, T0, T0)
    # A manifest that was not finished has a temporary name.
    (Path(scratch.removeprefix("file://")) / "_log/_unfinished").write_text('{"version": ')
    assert [r.metered for r in table.read().collect()] == [1.0]
    staged = table.stage_window(new, T0, T0)
    table.append(report_rows(spark, [(2, T0, 1, 3, 5.0), (2, T0 + timedelta(days=4), 1, 3, 6.0)]))
    with pytest.raises(CommitConflict):
        table.commit(staged)
    late = table.stage(report_rows(spark, [(3, T0, 1, 3, 7.0)]), "append", [], append=True)
    table.restate_window(new, T0, T0)
    table.commit(late)
    assert sorted(r.metered for r in table.read().collect()) == [2.0, 6.0, 7.0]


def test_export_clears_recomputed_days_without_rows(spark, scratch):
    rows = [(1, T0 + timedelta(days=d), 1, 3, float(d)) for d in range(4)]
    export_by_day(report_rows(spark, rows), scratch)
    export_by_day(report_rows(spark, rows[1:2]), scratch, RunWindow(T0, T0 + timedelta(days=2)))
    assert sorted(r.metered for r in spark.read.parquet(scratch).collect()) == [1.0, 3.0]
