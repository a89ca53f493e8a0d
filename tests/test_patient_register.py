"""Intake, far pages and name search of the patient register, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carepoints import schemas as S
from carepoints.operators import patients as PT

NOW = dt.datetime(2025, 10, 1)


def _one_by_one(store: list, offers: list) -> dict:
    hns, cids, status = {hn for hn, _ in store}, {cid for _, cid in store}, {}
    for seq, hn, cid, fname in sorted(offers):
        if not (hn and cid and fname):
            status[seq] = "missing_field"
        elif hn in hns:
            status[seq] = "duplicate_hn"
        elif cid in cids:
            status[seq] = "duplicate_cid"
        else:
            status[seq] = "accepted"
            hns.add(hn)
            cids.add(cid)
    return status


@pytest.mark.parametrize("seed", range(3))
def test_intake_equals_taking_offers_one_at_a_time(spark, seed):
    rng = random.Random(seed)
    people = [40, 15, 200][seed]
    offers = [
        (seq, rng.choice(["", None, " "]) if rng.random() < 0.05 else f"H{rng.randrange(people)}", f"C{rng.randrange(people)}", rng.choice(["F", "F", "F", ""]))
        for seq in rng.sample(range(1000), 120)
    ]
    offers += [(2000 + k, f"X{k // 2}", f"Y{(k + 1) // 2}", "F") for k in range(8)]  # each clashes with the one before
    store = [("H1", "C2"), ("H3", None)]
    got = PT.patient_intake(
        spark.createDataFrame([(hn, cid, "", "F", "L", None, "U", NOW, None) for hn, cid in store], S.PATIENT),
        spark.createDataFrame([(*o, "L", "desk") for o in offers], "seq long, hn string, cid string, fname string, lname string, desk string"),
    )
    assert {r.seq: r.status for r in got.collect()} == _one_by_one(store, offers)


def _patients(spark, names: list[tuple[str, str]]):
    return spark.createDataFrame([(f"{i:04}", None, "", f, last, None, "U", NOW, None) for i, (f, last) in enumerate(names)], S.PATIENT)


def test_any_page_opens_from_the_index(spark):
    patient = _patients(spark, [("a", "b")] * 25).repartition(5)
    index = PT.patient_page_index(patient, page_size=10)
    pages = [[r.hn for r in PT.indexed_page(patient, index, k).collect()] for k in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 5, 0]
    assert sum(pages, []) == [f"{i:04}" for i in reversed(range(25))]
    assert PT.patient_page_index(patient.where("false")).count() == 0


def test_name_search_equals_a_full_scan(spark):
    rng = random.Random(3)
    letters = "กณีาแ้ วAaBbé%_. "
    names = [("".join(rng.choices(letters, k=rng.randrange(6))), "".join(rng.choices(letters, k=rng.randrange(8)))) for _ in range(300)]
    full = [f"{f} {last}" for f, last in names]
    texts = {name[i : i + rng.randrange(1, 6)] for name in rng.sample(full, 40) for i in [rng.randrange(len(name))]} | {"zz", "AAB", "%", ""}
    got = PT.search_patient_names(PT.patient_name_index(_patients(spark, names)), sorted(texts))
    want = {(t, f"{i:04}") for t in texts for i, name in enumerate(full) if t.lower() in name.lower()}
    rows = [(r.search_text, r.hn) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
