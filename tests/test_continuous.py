"""Streaming, incremental, ingest and setup jobs: final results, restarts and reruns."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepoints import schemas as S
from carepoints.plans import incremental as INC
from carepoints.sources import ingest as ING
from carepoints.sources.tables import Tables, read_table
from carepoints.streaming import daily_points as DP
from carepoints.streaming import point_feed as PF
from carepoints.streaming import rate_edits as RE
from tests import fixtures as FX
from tests.oracle import norm_rows


def _split(spark, df, folder: str, parts: int, order: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order``; returns the file folders in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _arrive(src: str, staged: list[str], into: str) -> None:
    """Move staged one-file folders into the watched folder, like an export landing."""
    Path(into).mkdir(parents=True, exist_ok=True)
    for path in staged:
        for f in Path(path).glob("*.parquet"):
            f.rename(Path(into) / f"{Path(path).name}-{f.name}")


def test_daily_points_stream_survives_restart(spark, sf001, scratch):
    t = Tables(spark, sf001)
    staged = _split(spark, t.opitemrece, f"{scratch}/staged", 4, "rxdatetime")
    watched = f"{scratch}/in"
    _arrive(scratch, staged[:2], watched)
    q = DP.start_daily_points(spark, watched, t.p4p_doctor_point, f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    _arrive(scratch, staged[2:], watched)
    q = DP.start_daily_points(spark, watched, t.p4p_doctor_point, f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    got = DP.current_daily_points(spark, f"{scratch}/out")
    want = DP.daily_points(t.opitemrece, t.p4p_doctor_point)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_point_feed_takes_out_of_order_rows(spark, sf001, scratch):
    log = read_table(spark, sf001, "p4p_point_log")
    staged = _split(spark, log, f"{scratch}/staged", 3, "p4p_point_log_id")
    watched = f"{scratch}/in"
    for part in staged[::-1]:
        _arrive(scratch, [part], watched)
        PF.start_point_feed(spark, watched, f"{scratch}/out", f"{scratch}/ckpt", files_per_trigger=1).awaitTermination()
    got = PF.current_feed(spark, f"{scratch}/out")
    want = PF.latest_points(log)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_rate_edit_stream_chains_across_batches(spark, sf001, scratch):
    from carepoints.operators.edits import apply_rate_edits

    base = Tables(spark, sf001)
    edits = base.p4p_point_edit
    staged = _split(spark, edits, f"{scratch}/staged", 5, "seq")
    watched = f"{scratch}/in"
    _arrive(scratch, staged[:3], watched)
    RE.start_rate_edit_stream(spark, watched, base, f"{scratch}/out", f"{scratch}/ckpt", files_per_trigger=1).awaitTermination()
    _arrive(scratch, staged[3:], watched)
    RE.start_rate_edit_stream(spark, watched, base, f"{scratch}/out", f"{scratch}/ckpt", files_per_trigger=1).awaitTermination()
    batch = apply_rate_edits(edits, base.p4p_doctor_point, base.tmp_p4p_point, base.p4p_point_log)
    streamed_rates, streamed_sheet, streamed_log = RE.current_state(spark, base, f"{scratch}/out")
    assert norm_rows(streamed_rates.collect()) == norm_rows(batch.next_rates.collect())
    assert norm_rows(streamed_sheet.collect()) == norm_rows(batch.next_worksheet.collect())
    assert streamed_log.count() == batch.next_audit.count()
    assert streamed_log.select("p4p_point_log_id").distinct().count() == streamed_log.count()


def test_edits_of_one_export_apply_in_seq_order_whatever_the_order_of_its_files(spark, scratch):
    from carepoints.operators.edits import apply_rate_edits

    sheet = spark.createDataFrame([("Surgery", "A", "Cast", FX.dec(4), FX.dec(4), FX.dec(4), None)], S.WORKSHEET)
    base = Tables(spark, scratch).override(p4p_doctor_point=FX.rates(spark), tmp_p4p_point=sheet, p4p_point_log=FX.empty(spark, S.AUDIT_LOG))
    rows = [(seq, dt.datetime(2024, 3, seq), "AB"[seq % 2], FX.dec(seq), True, None, False, None, None) for seq in range(1, 13)]
    edits = spark.createDataFrame(rows, S.RATE_EDITS)
    watched = f"{scratch}/in"
    _arrive(scratch, _split(spark, edits, f"{scratch}/staged", 3, "seq"), watched)
    for age, path in enumerate(sorted(Path(watched).glob("*.parquet"))):
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))
    RE.start_rate_edit_stream(spark, watched, base, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    want = apply_rate_edits(edits, base.p4p_doctor_point, sheet, base.p4p_point_log)
    got = RE.current_state(spark, base, f"{scratch}/out")
    for streamed, batch in zip(got, (want.next_rates, want.next_worksheet, want.next_audit), strict=True):
        assert norm_rows(streamed.collect()) == norm_rows(batch.collect())


def test_daily_upsert_rerun_and_batching_do_not_matter(spark, sf001, scratch):
    t = Tables(spark, sf001)
    lines, rates = t.opitemrece, t.p4p_doctor_point
    span = lines.agg(F.min(INC.record_time(lines)).alias("lo"), F.max(INC.record_time(lines)).alias("hi")).first()
    monthly = INC.monthly_batches(span["lo"], span["hi"], 1)
    for lo, hi in monthly:
        INC.upsert_daily_points(spark, lines, rates, f"{scratch}/a", lo, hi)
    lo, hi = monthly[3]
    INC.upsert_daily_points(spark, lines, rates, f"{scratch}/a", lo, hi)
    for lo, hi in INC.monthly_batches(span["lo"], span["hi"], 12):
        INC.upsert_daily_points(spark, lines, rates, f"{scratch}/b", lo, hi)
    full = INC.daily_rows(lines, rates).select("vstdate", "doctor", "line_count", "total_point", "last_recorded")
    a = norm_rows(INC.read_daily_points(spark, f"{scratch}/a").collect())
    b = norm_rows(INC.read_daily_points(spark, f"{scratch}/b").collect())
    assert a == b == norm_rows(full.collect())


def test_ingest_rerun_loads_no_file_twice(spark, odd, scratch):
    lines = read_table(spark, odd, "opitemrece")
    staged = _split(spark, lines, f"{scratch}/staged", 2, "vn")
    watched = f"{scratch}/in"
    _arrive(scratch, staged[:1], watched)
    for q in ING.start_ingest(spark, watched, f"{scratch}/out", f"{scratch}/ckpt"):
        q.awaitTermination()
    _arrive(scratch, staged[1:], watched)
    for _ in range(2):
        for q in ING.start_ingest(spark, watched, f"{scratch}/out", f"{scratch}/ckpt"):
            q.awaitTermination()
    accepted = ING.read_accepted(spark, f"{scratch}/out")
    quarantined = ING.read_quarantine(spark, f"{scratch}/out")
    assert accepted.count() + quarantined.count() == lines.count()
    want_ok, want_bad = ING.split_lines(lines)
    assert norm_rows(accepted.collect()) == norm_rows(want_ok.collect())
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert quarantined.count() == want_bad.count()
    ingested = Tables(spark, f"{scratch}/out").opitemrece.where(F.col("vstdate") == F.lit("2024-01-15").cast("date"))
    plan = ingested._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(vstdate" in plan
    assert ingested.count() == want_ok.where(F.col("vstdate") == F.lit("2024-01-15").cast("date")).count()


def test_ingest_writes_few_files_per_date(spark, sf001, scratch):
    lines = read_table(spark, sf001, "opitemrece")
    lines.repartition(12).write.parquet(f"{scratch}/in")
    for q in ING.start_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"):
        q.awaitTermination()
    accepted = ING.read_accepted(spark, f"{scratch}/out")
    files = accepted.select(F.input_file_name()).distinct().count()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert files <= accepted.select("vstdate").distinct().count() + ranges


def test_stream_restarts_after_a_stop_between_publishing_and_recording(spark, sf001, scratch):
    t = Tables(spark, sf001)
    staged = _split(spark, t.opitemrece, f"{scratch}/staged", 2, "vn")
    watched = f"{scratch}/in"
    _arrive(scratch, staged[:1], watched)
    DP.start_daily_points(spark, watched, t.p4p_doctor_point, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    # The same checkpoint as it stands when the stream stops before the record of its last batch.
    shutil.copytree(f"{scratch}/ckpt", f"{scratch}/stopped", ignore=shutil.ignore_patterns("commits"))
    DP.start_daily_points(spark, watched, t.p4p_doctor_point, f"{scratch}/out", f"{scratch}/stopped").awaitTermination()
    _arrive(scratch, staged[1:], watched)
    DP.start_daily_points(spark, watched, t.p4p_doctor_point, f"{scratch}/out", f"{scratch}/stopped").awaitTermination()
    want = DP.daily_points(t.opitemrece, t.p4p_doctor_point)
    assert norm_rows(DP.current_daily_points(spark, f"{scratch}/out").collect()) == norm_rows(want.collect())


def test_new_checkpoint_adds_edits_to_an_existing_target(spark, sf001, scratch):
    from carepoints.operators.edits import apply_rate_edits

    base = Tables(spark, sf001)
    staged = _split(spark, base.p4p_point_edit, f"{scratch}/staged", 2, "seq")
    for k, part in enumerate(staged):
        _arrive(scratch, [part], f"{scratch}/in{k}")
        RE.start_rate_edit_stream(spark, f"{scratch}/in{k}", base, f"{scratch}/out", f"{scratch}/ckpt{k}").awaitTermination()
    want = apply_rate_edits(base.p4p_point_edit, base.p4p_doctor_point, base.tmp_p4p_point, base.p4p_point_log).next_rates
    assert norm_rows(RE.current_state(spark, base, f"{scratch}/out")[0].collect()) == norm_rows(want.collect())


def test_daily_points_follow_rate_edits_and_late_lines(spark, sf001, scratch):
    t = Tables(spark, sf001)
    lines, rates, target = t.opitemrece, t.p4p_doctor_point, f"{scratch}/daily"
    span = lines.agg(F.min(INC.record_time(lines)).alias("lo"), F.max(INC.record_time(lines)).alias("hi")).first()
    ((lo, hi),) = INC.monthly_batches(span["lo"], span["hi"], 1200)
    columns = ["vstdate", "doctor", "line_count", "total_point", "last_recorded"]
    INC.upsert_daily_points(spark, lines.where("vn < '5'"), rates, target, lo, hi)
    INC.upsert_daily_points(spark, lines, rates, target, lo, hi)
    assert norm_rows(INC.read_daily_points(spark, target).collect()) == norm_rows(INC.daily_rows(lines, rates).select(*columns).collect())
    doubled = rates.withColumn("point", (F.col("point") * 2).cast("decimal(15,3)"))
    assert INC.refresh_daily_points(spark, lines, doubled, rates, target) > 0
    assert norm_rows(INC.read_daily_points(spark, target).collect()) == norm_rows(INC.daily_rows(lines, doubled).select(*columns).collect())
    assert INC.refresh_daily_points(spark, lines, doubled, rates, target) == 0
