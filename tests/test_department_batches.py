"""Many department assignments at once against making them one by one, on random tags made up for the tests."""

from __future__ import annotations

import random

import pytest

from carepoints import schemas as S
from carepoints.operators.roster import apply_department_assignments

TAGS = [None, "", "  ", "1, 2", " 3,2 ", "12,4", "8,x,5,5", "2", ",2,,1", "1,2,3", " 2"]


def _one_by_one(positions: dict, doctors: list, batch: list):
    tags, own, syncs = dict(positions), {d[0]: d[2] for d in doctors}, dict.fromkeys((d[0] for d in doctors), 0)
    for _, dept, selected in sorted(batch):
        before = {p for p, t in tags.items() if f",{dept}," in f",{(t or '').strip()},"}
        for p, t in tags.items():
            kept = [x.strip() for x in (t or "").strip().split(",") if x.strip() not in ("", dept)]
            if p in selected:
                tags[p] = ",".join([*kept, dept])
            elif ",".join(kept) != (t or "").strip():
                tags[p] = ",".join(kept) or None
        for code, p, _ in doctors:
            if p in tags and (p in before or p in selected):
                valid = sorted(x.strip() for x in (tags[p] or "").split(",") if x.strip() in tuple("12345678"))
                own[code], syncs[code] = ",".join(valid) or None, syncs[code] + 1
    return tags, {(code, p, tags.get(p), own[code], syncs[code]) for code, p, _ in doctors}


@pytest.mark.parametrize("seed", range(5))
def test_a_batch_equals_single_assignments(spark, seed):
    rng = random.Random(seed)
    positions = dict(enumerate(TAGS * 2, 1))
    doctors = [(f"D{i:02}", rng.choice([None, 99, *positions]), rng.choice(TAGS)) for i in range(50)]
    batch = [(k * 3, rng.choice("1235x"), rng.sample([*positions, 77], rng.choice([0, 1, 5]))) for k in range([1, 2, 6, 15, 0][seed])]
    next_positions, synced = apply_department_assignments(
        spark.createDataFrame([(p, "n", t) for p, t in positions.items()], S.POSITION),
        spark.createDataFrame([(c, "n", p, "Y", t) for c, p, t in doctors], S.DOCTOR),
        spark.createDataFrame(batch, "seq long, dept string, selected array<int>"),
    )
    tags, expected = _one_by_one(positions, doctors, batch)
    assert {r.id: r.hos_guid for r in next_positions.collect()} == tags
    assert {tuple(r) for r in synced.collect()} == expected
