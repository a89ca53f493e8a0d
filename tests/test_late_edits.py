"""Rate edits that arrive out of order leave the log and the tables of a run in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carepoints import schemas as S
from carepoints.operators.edits import apply_rate_edits
from carepoints.streaming import late_edits as LE
from tests import fixtures as FX
from tests.oracle import norm_rows


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_batch_result(spark, scratch, seed):
    rng = random.Random(seed)
    edits = [
        (
            seq, dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(400)), rng.choice("AAABCQ"), rng.choice([None, FX.dec(rng.randrange(9))]),
            rng.random() < 0.6, rng.choice(["Y", "N", "XX", None]), rng.random() < 0.3, None, None,
        )
        for seq in range(1, 60)
    ]
    rates, sheet = FX.rates(spark, duplicate_a=True), FX.empty(spark, S.WORKSHEET)
    result = apply_rate_edits(spark.createDataFrame(edits, S.RATE_EDITS), rates, sheet, FX.empty(spark, S.AUDIT_LOG))
    arriving = rng.sample(edits, len(edits))
    written = []
    for part in (arriving[:25], arriving[25:40], arriving[20:45], arriving[45:]):  # some arrive twice
        spark.createDataFrame(part, S.RATE_EDITS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        LE.start_late_edit_stream(spark, f"{scratch}/in", rates, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        written.append(LE.read_entries(spark, f"{scratch}/out").count())
    log = LE.repaired_log(spark, f"{scratch}/out")
    assert norm_rows(log.drop("overtaken").collect()) == norm_rows(result.audit_rows.drop("p4p_point_log_id").select(log.columns[:-1]).collect())
    accepted = {r.seq: r for r in log.collect()}
    late = {s for s, r in accepted.items() for o in accepted.values() if o.icode == r.icode and o.seq > s and o.update_datetime < r.update_datetime}
    assert {s for s, r in accepted.items() if r.overtaken} == late and written == sorted(written)
    next_rates, _ = LE.repaired_tables(spark, f"{scratch}/out", rates, sheet)
    assert norm_rows(next_rates.collect()) == norm_rows(result.next_rates.collect())
