"""Period activity from daily summaries against counting the lines."""

from __future__ import annotations

import datetime as dt
import random

from carepoints import schemas as S
from carepoints.plans import activity as A
from tests import fixtures as FX


def _lines(spark, rows):
    return spark.createDataFrame([("v", hn, icode, 1, None, day, None, at, doctor, None) for day, doctor, hn, icode, at in rows], S.SERVICE_LINES)


def test_every_period_equals_the_lines(spark, scratch):
    rng = random.Random(9)
    rows = [
        (dt.date(2024, rng.choice([1, 2, 4]), rng.randrange(1, 29)), rng.choice([None, "D1", "D2", "D2 "]), f"H{rng.randrange(40)}", rng.choice("AAX"), None)
        for _ in range(200)
    ]
    rows += rows[:20]
    A.store_summaries(spark, _lines(spark, rows[:150]), FX.rates(spark), scratch)
    # The rest is recorded later and renews only its own days.
    late = [(*r[:4], dt.datetime(2025, 1, 1)) for r in rows[150:]]
    known = _lines(spark, rows[:150] + late)
    assert A.update_summaries(spark, known, FX.rates(spark), scratch, dt.datetime(2024, 12, 1), dt.datetime(2025, 2, 1)) == len({r[0] for r in late})
    got = A.period_activity(A.read_summaries(spark, scratch), dt.date(2024, 1, 1), dt.date(2024, 5, 31)).collect()
    want = {}
    for start in range(1, 6):
        for end in range(start, 6):
            for day, doctor, hn, icode, _ in rows:
                if icode == "A" and start <= day.month <= end:
                    days, people = want.setdefault((start, end, doctor), (set(), set()))
                    days.add(day)
                    people.add(hn)
    assert {(r.from_month.month, r.to_month.month, r.doctor): (r.active_days, r.patients_estimate) for r in got} == {
        key: (len(days), len(people)) for key, (days, people) in want.items()
    }
    assert len(got) == len(want)
