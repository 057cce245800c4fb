"""Streaming jobs: arrival order, late documents and restarts."""

from datetime import datetime, timedelta

from tests.compare import diff_rows, spark_rows
from tests.factories import T0, definitions, events, hours_of, meters, metered, ts
from wattscore.operators.analytics import meter_plan_as_of
from wattscore.operators.assets import metered_output
from wattscore.sources import schemas
from wattscore.streaming import jobs as streams
from wattscore.streaming.epochs import latest_per_key


def _write_batches(spark, frames, folder):
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i}")


def test_metered_output_stream_with_late_data_and_restart(spark, scratch):
    meter = meters(spark, [(5, 1, 1, None, None, None), (6, 1, 3, None, None, None)])
    docs = [
        (1, 1, 5, T0, T0 + timedelta(days=1), hours_of(lambda h: [1.0], 3)),
        (2, 1, 5, T0, T0 + timedelta(days=9), hours_of(lambda h: [2.0], 3)),  # re-delivered, late
        (3, 1, 6, T0, T0 + timedelta(days=1), hours_of(lambda h: [5.0], 3)),  # inactive meter
        (4, 1, 5, T0 - timedelta(days=30), T0 + timedelta(days=2), hours_of(lambda h: [4.0], 2)),  # old hours
    ]
    frames = [metered(spark, [d]) for d in docs]
    src = scratch + "/in"
    _write_batches(spark, frames[:2], src)
    sink, ckpt = scratch + "/out", scratch + "/ckpt"
    stream = streams.file_stream(spark, src + "/batch=*", schemas.METERED_DOC)
    streams.run_to_completion(streams.start_metered_output(stream, meter, sink, ckpt, since=None))
    # Restart from the checkpoint after more documents land.
    for i, df in enumerate(frames[2:], start=2):
        df.coalesce(1).write.mode("overwrite").parquet(f"{src}/batch={i}")
    stream = streams.file_stream(spark, src + "/batch=*", schemas.METERED_DOC)
    streams.run_to_completion(streams.start_metered_output(stream, meter, sink, ckpt, since=None))
    got = streams.read_metered_output(spark, sink)
    want = metered_output(metered(spark, docs), meter, None)
    assert not diff_rows(spark_rows(got), spark_rows(want))
    assert got.count() == 5


def test_latest_plan_stream_ignores_older_late_revision(spark, scratch):
    defs = definitions(spark, [(50, 5, 11)])
    vf, vt = ts("2025-03-10 00:00:00"), ts("2025-03-10 02:00:00")
    newer = (2, 50, 70.0, vf, vt, None, None, None, ts("2025-03-01 10:00:00"))
    older = (1, 50, 30.0, vf, vt, None, None, None, ts("2025-03-01 09:00:00"))
    src = scratch + "/in"
    _write_batches(spark, [events(spark, [newer]), events(spark, [older])], src)
    stream = streams.file_stream(spark, src + "/batch=*", schemas.AVAILABILITY_EVENT)
    sink = scratch + "/out"
    streams.run_to_completion(streams.start_latest_plan(stream, defs, sink, scratch + "/ckpt"))
    got = sorted((r["ts"].hour, r["value"]) for r in streams.read_latest_plan(spark, sink).collect())
    assert got == [(0, 70.0), (1, 70.0), (2, 70.0)]
    batch = meter_plan_as_of(events(spark, [newer, older]), defs, "9999-12-31 00:00:00")
    assert sorted((r["ts"].hour, r["value"]) for r in batch.collect()) == got


def test_latest_row_of_a_key_may_hold_a_null(spark):
    rows = spark.createDataFrame(
        [(1, 5.0, "a", 0), (1, None, "b", 12), (1, 7.0, None, 3), (None, 2.0, "c", 1), (None, 3.0, "d", 2)],
        "id long, value double, note string, epoch long")
    got = latest_per_key(rows.repartition(3), ["id"])
    assert got.columns == ["id", "value", "note"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == [(1, None, "b"), (None, 3.0, "d")]
    assert latest_per_key(rows.limit(0), ["id"]).collect() == []


def test_validated_documents_are_not_kept(spark, scratch, monkeypatch):
    day = datetime(2025, 3, 10)
    spark.createDataFrame([(1, 1, 1, day, day, None), (2, 1, 1, day, day, [])], schemas.METERED_DOC).write.parquet(f"{scratch}/in")
    monkeypatch.setattr(type(spark.range(1)), "persist", None)
    docs = streams.file_stream(spark, f"{scratch}/in", schemas.METERED_DOC)
    streams.run_to_completion(streams.start_document_validation(docs, "metered_doc", False, f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/checkpoint"))
    verdicts = streams.read_document_verdicts(spark, "metered_doc", f"{scratch}/clean", f"{scratch}/bad", schemas.METERED_DOC).collect()
    assert sorted(r.doc_id for r in verdicts) == [1, 2] and all(r.valid == (r.reason is None) for r in verdicts)
