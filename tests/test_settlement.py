"""Closed months and pay runs against scoring every line at every closing, on small random tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from carepoints import schemas as S
from carepoints.operators import audit as A
from carepoints.operators import settlement as ST
from carepoints.plans import ledger as L
from tests import fixtures as FX

ITEMS = ["A", "B", "C", "D", "E"]
DAY, DAYS = dt.date(2024, 1, 1), 200


def _time(rng: random.Random) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 260))


def _tables(seed: int):
    rng = random.Random(seed)
    lines = [
        (DAY + dt.timedelta(days=rng.randrange(DAYS)), rng.choice([None, "D1", "D2", "D3"]), rng.choice([*ITEMS, "X"]), rng.choice([None, _time(rng)]))
        for _ in range(150)
    ]
    lines += lines[:10] + [(dt.date(2024, 1, 3), "D1", "A", dt.datetime(2024, 2, 6)), (dt.date(2024, 1, 3), "D1", "A", dt.datetime(2024, 2, 5, 23))]
    rates = [(i, rng.choice([None, Decimal(rng.randrange(-4, 40)) / 4])) for i in [*ITEMS, "A"]]
    log = [
        (k, rng.choice(ITEMS[:4]), rng.choice([None, Decimal(rng.randrange(9))]), rng.choice([None, Decimal(rng.randrange(1, 9))]), _time(rng))
        for k in range(25)
    ]
    return lines, rates, log


def _frames(spark, lines, rates, log):
    return (
        spark.createDataFrame([("v", "h", i, 1, None, day, None, at, doctor, None) for day, doctor, i, at in lines], S.SERVICE_LINES),
        spark.createDataFrame([(1, i, None, p, "Y", None, None, None, None) for i, p in rates], S.RATE_CARD),
        spark.createDataFrame([(k, i, old, new, at, None, None) for k, i, old, new, at in log], S.AUDIT_LOG),
    )


def _points(item: str, at: dt.datetime | None, rates, log) -> Decimal:
    """An item's points at a time, read off the log entry by entry."""
    entries = sorted(((t, k, old, new) for k, i, old, new, t in log if i == item), key=lambda x: x[:2])
    total = Decimal(0)
    for _, point in (r for r in rates if r[0] == item):
        if at is not None and entries:
            done = [e for e in entries if e[0] <= at]
            point = done[-1][3] if done else entries[0][2]
        total += point or 0
    return total


@pytest.mark.parametrize("seed", [1, 2])
def test_closed_months_equal_scoring_each_line(spark, seed):
    lines, rates, log = _tables(seed)
    want: dict = {}
    for day, doctor, item, at in lines:
        if item == "X":
            continue
        closing = dt.datetime(day.year, day.month + 1, 6)
        row = want.setdefault((day.replace(day=1), doctor), [Decimal(0)] * 3)
        late, now = at is not None and at >= closing, _points(item, None, rates, log)
        row[0] += 0 if late else _points(item, closing, rates, log)
        row[1] += now if late else 0
        row[2] += now
    got = ST.closed_month_adjustments(*_frames(spark, lines, rates, log)).collect()
    assert {(r.month, r.doctor): [r.points_closed, r.late_points, r.points_now] for r in got} == want and len(got) == len(want)
    assert all(r.points_now == r.points_closed + r.late_points + r.rate_change_points for r in got)


def _dues(closings, lines, rates, log) -> Counter:
    dues: Counter = Counter()
    for closing in closings:
        for day, doctor, item, at in lines:
            if (day.year, day.month) < (closing.year, closing.month) and (at is None or at < closing):
                dues[closing.date(), day.replace(day=1), doctor] += _points(item, closing, rates, log)
    return dues


def test_pay_runs_add_up_to_each_due(spark, scratch):
    lines, rates, log = _tables(3)
    closings = L.run_closings(dt.date(2024, 2, 1), dt.date(2024, 9, 1))
    frames, dues = _frames(spark, lines, rates, log), _dues(closings, lines, rates, log)
    once, steps = f"{scratch}/once", f"{scratch}/steps"
    assert L.append_pay_runs(spark, *frames, once, closings) == 8
    rows = L.read_ledger(spark, once).collect()
    assert all(r.amount != 0 for r in rows) and len({r[:3] for r in rows}) == len(rows)
    for (run, month, doctor), due in dues.items():
        assert sum(r.amount for r in rows if r.run_date <= run and (r.month, r.doctor) == (month, doctor)) == due
    assert [L.append_pay_runs(spark, *frames, steps, closings[:k]) for k in (3, 3, 8, 8)] == [3, 0, 5, 0]
    assert sorted(map(str, L.read_ledger(spark, steps).collect())) == sorted(map(str, rows))


def test_a_run_settles_lines_that_came_in_with_an_old_date(spark, scratch):
    lines, rates, log = _tables(4)
    closings = L.run_closings(dt.date(2024, 2, 1), dt.date(2024, 5, 1))
    L.append_pay_runs(spark, *_frames(spark, lines[:60], rates, log), scratch, closings[:2])
    L.append_pay_runs(spark, *_frames(spark, lines, rates, log), scratch, closings)
    rows = L.read_ledger(spark, scratch).collect()
    for (run, month, doctor), due in _dues(closings[2:], lines, rates, log).items():
        assert sum(r.amount for r in rows if r.run_date <= run and (r.month, r.doctor) == (month, doctor)) == due


def test_worksheet_edits_are_told_apart(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    log = [
        (1, "A", None, FX.dec(0), t1, None, None),
        (2, "A", FX.dec(1.005), FX.dec(2), t2, None, None),
        (3, "A", FX.dec(1.014), FX.dec(2), t2, None, None),
        (4, "A", FX.dec(1.011), FX.dec(2), t2, None, None),
        (5, None, None, FX.dec(0), None, None, None),
        (5, None, None, FX.dec(0), None, None, None),
        (6, "B", None, FX.dec(3), t1, None, None),
    ]
    sheet = [(1, "A", None, None, FX.dec("1.01"), FX.dec(2), "x", t2), (2, "A", "m", None, FX.dec("1.01"), FX.dec(2), "y", t2), (3, "B", None, None, None, None, None, t1)]
    got = A.audit_origin(spark.createDataFrame(log, S.AUDIT_LOG), spark.createDataFrame(sheet, S.WORKSHEET_LOG)).collect()
    assert sorted((r.p4p_point_log_id, r.origin) for r in got) == [
        (1, "import"), (2, "rate_edit"), (3, "worksheet"), (4, "worksheet"), (5, "import"), (5, "rate_edit"), (6, "rate_edit"),
    ]
