"""Patient records: listing, lookup, statistics and batched maintenance.

Every change is a batch transform from (stored table, change rows) to
(next table, rejected rows). "First row per key" and "latest value per key"
are grouped aggregations (``min``/``max_by``), not windows, so a key that
repeats very often is combined partially in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.functions import expr as X
from carepoints.operators.ordering import number_within
from carepoints.operators.ratecard import top_rows
from carepoints.schemas import PATIENT, TS
from carepoints.session import stored

PATCH_FIELDS = ["pname", "fname", "lname", "birthdate", "sex"]


def patient_page(patient: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """Patients by hn descending (binary order), rows offset+1..offset+limit, numbered."""
    order = [F.col("hn").desc_nulls_first()] + [F.col(c).desc_nulls_first() for c in PATIENT.fieldNames() if c != "hn"]
    return top_rows(patient, order, limit, offset).select("row_no", *PATIENT.fieldNames())


def patient_page_index(patient: DataFrame, page_size: int = 100) -> DataFrame:
    """Borders of all pages of patients by falling hn: page_no, first_hn (the largest), last_hn and row_count."""
    numbered = number_within(patient.select("hn"), [], [F.col("hn").desc_nulls_last()], name="n")
    page = F.floor((F.col("n") - 1) / page_size) + 1
    return numbered.groupBy(page.alias("page_no")).agg(
        F.max("hn").alias("first_hn"), F.min("hn").alias("last_hn"), F.count(F.lit(1)).alias("row_count")
    )


def indexed_page(patient: DataFrame, index: DataFrame, page_no: int) -> DataFrame:
    """The patients of one page, by falling hn. Only rows between the page's borders are read, however far it is."""
    borders = index.where(F.col("page_no") == page_no).first()
    if borders is None:
        return patient.where("false")
    return patient.where(F.col("hn").between(borders["last_hn"], borders["first_hn"])).orderBy(F.desc("hn"))


# Stands after the end of a name, so that its last letters begin a triple too.
_NAME_END = "\0\0"


def patient_name_index(patient: DataFrame) -> DataFrame:
    """(gram, hn, fname, lname): every run of three letters of each patient's lower-cased full name."""
    name = F.lower(F.concat("fname", F.lit(" "), "lname"))
    padded = F.concat(name, F.lit(_NAME_END))
    grams = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.substring(padded, i, F.lit(3)))
    return patient.where(name.isNotNull()).select(F.explode(F.array_distinct(grams)).alias("gram"), "hn", "fname", "lname")


def search_patient_names(index: DataFrame, texts: Sequence[str]) -> DataFrame:
    """(search_text, hn, fname, lname) of the patients whose full name contains a text, whatever its case.

    Only index rows of each text's rarest run of three letters are looked at, or those that begin with a shorter text, and
    every hit is checked against the whole name. Spaces count, and no character has a special meaning.
    An index written in the order of ``gram`` lets Parquet skip the rest.
    """
    triples = {t: {t.lower()[i : i + 3] for i in range(len(t.lower()) - 2)} for t in texts}
    wanted = sorted(set().union(*triples.values()))
    counts = dict(index.where(F.col("gram").isin(wanted)).groupBy("gram").count().collect()) if wanted else {}
    name = F.lower(F.concat("fname", F.lit(" "), "lname"))
    found, hits = F.lit(False), []
    for text, grams in triples.items():
        near = F.col("gram") == min(sorted(grams), key=lambda g: counts.get(g, 0)) if grams else F.col("gram").startswith(text.lower())
        found = found | near
        hits.append(F.when(near & name.contains(F.lit(text.lower())), F.lit(text)))
    texts_hit = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")
    return index.where(found).select(F.explode(texts_hit).alias("search_text"), "hn", "fname", "lname").distinct()


def lookup_patients(patient: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per distinct key hn: found flag and the patient's details (NULL when not found)."""
    wanted = keys.select("hn").distinct()
    found = patient.select("hn", "cid", "pname", "fname", "lname", "birthdate", "sex", F.lit(True).alias("_hit"))
    return wanted.join(found, "hn", "left").select(
        "hn", F.coalesce("_hit", F.lit(False)).alias("found"), "cid", "pname", "fname", "lname", "birthdate", "sex"
    )


def patient_stats(patient: DataFrame) -> DataFrame:
    return patient.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count(F.when(F.col("sex") == "M", F.lit(1))).alias("male_count"),
        F.count(F.when(F.col("sex") == "F", F.lit(1))).alias("female_count"),
        F.count("birthdate").alias("with_birthdate"),
    )


def duplicate_cid_patients(patient: DataFrame) -> DataFrame:
    """Patients whose non-empty cid is held by two or more patients, with the holder count."""
    valid = patient.where(F.col("cid").isNotNull() & (F.col("cid") != ""))
    holders = valid.groupBy("cid").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= 2)
    return valid.join(holders, "cid").select("cid", "hn", "fname", "lname", "holders")


def _missing_field() -> Column:
    missing = [F.coalesce(F.col(c), F.lit("")) == "" for c in ("hn", "cid", "fname", "lname")]
    return missing[0] | missing[1] | missing[2] | missing[3]


def new_patients(accepted: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows for the patient table, with '' for a missing title and 'U' for a missing sex."""
    return accepted.select(
        "hn",
        "cid",
        F.coalesce(F.col("pname"), F.lit("")).alias("pname"),
        "fname",
        "lname",
        "birthdate",
        X.default_if_blank("sex", "U").alias("sex"),
        F.lit(now).cast(TS).alias("created_at"),
        F.lit(now).cast(TS).alias("updated_at"),
    )


def patient_intake(store: DataFrame, offers: DataFrame) -> DataFrame:
    """The offers with their ``status``, as if taken one at a time by rising ``seq``.

    An offer gets the first status that fits: missing_field (hn, cid, fname or lname NULL or ''), duplicate_hn or duplicate_cid
    if the store or an offer accepted before has its hn or cid, else accepted. Rejected offers block nothing.

    All offers that are the first for both their hn and their cid among those still open are accepted together,
    and every open offer that they clash with is out. So there are as many rounds as the longest row of
    offers that wait for each other, which is short unless offers arrive sorted along a chain of clashes.
    """
    keys = ("hn", "cid")
    left = offers.where(~_missing_field()).select("seq", *keys)
    for key in keys:
        left = left.join(store.select(key), key, "left_anti")
    left, accepted = stored(left, "open-offers"), []
    while not left.isEmpty():
        first = left
        for key in keys:
            first = first.join(left.groupBy(key).agg(F.min("seq").alias("seq")), [key, "seq"], "left_semi")
        accepted.append(stored(first.select("seq", *keys), "accepted-offers"))
        for key in keys:
            left = left.join(accepted[-1].select(key), key, "left_anti")
        left = stored(left, "open-offers")
    taken = store.select(F.lit(None).cast("long").alias("seq"), *keys)
    for part in accepted:
        taken = taken.unionByName(part)
    taken = stored(taken, "taken-numbers")
    decided = offers
    for key in keys:
        holder = taken.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.coalesce("seq", F.lit(-(1 << 62)))).alias(f"_{key}_taken"))
        decided = decided.join(holder, key, "left")
    status = (
        F.when(_missing_field(), "missing_field")
        .when(F.col("_hn_taken") < F.col("seq"), "duplicate_hn")
        .when(F.col("_cid_taken") < F.col("seq"), "duplicate_cid")
        .otherwise("accepted")
    )
    return decided.select(*offers.columns, status.alias("status"))


def _first_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows that are the first (lowest ``seq``) of their ``key``."""
    firsts = df.groupBy(key).agg(F.min("seq").alias("_first"))
    return df.join(firsts, key).withColumn("_is_first", F.col("seq") == F.col("_first")).drop("_first")


def register_patients(store: DataFrame, batch: DataFrame, now: dt.datetime):
    """Register new patients. Returns (accepted rows, rejected (seq, hn, reason), next store).

    ``batch`` has ``seq`` (offer order) and the patient columns. Rejections,
    in order: missing_field (hn, cid, fname or lname NULL or ''), a clash with
    a stored hn or cid, then all but the first row per hn (duplicate_hn) and
    per cid (duplicate_cid). Defaults: pname '' and sex 'U'.
    """
    staged = batch.withColumn("_reason", F.when(_missing_field(), F.lit("missing_field")))
    stored_hn = store.select("hn").distinct().withColumn("_hn_taken", F.lit(True))
    stored_cid = store.where(F.col("cid").isNotNull()).select("cid").distinct().withColumn("_cid_taken", F.lit(True))
    staged = staged.join(stored_hn, "hn", "left").join(stored_cid, "cid", "left")
    staged = staged.withColumn(
        "_reason",
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("_hn_taken"), F.lit("duplicate_hn"))
        .when(F.col("_cid_taken"), F.lit("duplicate_cid")),
    ).drop("_hn_taken", "_cid_taken")
    valid = staged.where(F.col("_reason").isNull())
    by_hn = _first_by_key(valid, "hn")
    after_hn = by_hn.where(F.col("_is_first")).drop("_is_first")
    dup_hn = by_hn.where(~F.col("_is_first")).withColumn("_reason", F.lit("duplicate_hn")).drop("_is_first")
    by_cid = _first_by_key(after_hn, "cid")
    accepted_rows = by_cid.where(F.col("_is_first")).drop("_is_first")
    dup_cid = by_cid.where(~F.col("_is_first")).withColumn("_reason", F.lit("duplicate_cid")).drop("_is_first")
    rejected = (
        staged.where(F.col("_reason").isNotNull())
        .unionByName(dup_hn)
        .unionByName(dup_cid)
        .select("seq", "hn", F.col("_reason").alias("reason"))
    )
    accepted = new_patients(accepted_rows, now)
    next_store = store.select(*PATIENT.fieldNames()).unionByName(accepted)
    return accepted, rejected, next_store


def patch_patients(store: DataFrame, patches: DataFrame, now: dt.datetime):
    """Apply field patches in ``seq`` order. Returns (patched rows, rejected (seq, hn, reason), next store).

    A NULL field keeps the stored value, any given value (including '')
    overwrites it, and a later patch wins per field. Patches of unknown hn
    are rejected with reason unknown_hn.
    """
    known = patches.join(store.select("hn"), "hn", "left_semi")
    rejected = patches.join(store.select("hn"), "hn", "left_anti").select(
        "seq", "hn", F.lit("unknown_hn").alias("reason")
    )
    latest = known.groupBy("hn").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}") for c in PATCH_FIELDS]
    )
    joined = store.join(latest, "hn")
    patched = joined.select(
        "hn",
        "cid",
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in PATCH_FIELDS],
        "created_at",
        F.lit(now).cast(TS).alias("updated_at"),
    ).select(*PATIENT.fieldNames())
    next_store = store.join(latest.select("hn"), "hn", "left_anti").select(*PATIENT.fieldNames()).unionByName(patched)
    return patched, rejected, next_store


def delete_patients(store: DataFrame, keys: DataFrame):
    """Delete by hn. Returns (one row per distinct key with a ``deleted`` flag, next store)."""
    wanted = keys.select("hn").distinct()
    present = store.select("hn").distinct().withColumn("_hit", F.lit(True))
    report = wanted.join(present, "hn", "left").select("hn", F.coalesce("_hit", F.lit(False)).alias("deleted"))
    next_store = store.join(wanted, "hn", "left_anti")
    return report, next_store


def merge_patient_snapshot(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a feed of changed rows into a snapshot by hn, newest version winning.

    ``feed`` has ``feed_seq`` (its order). A row's time is updated_at, or
    created_at when that is NULL. On equal times the feed beats the snapshot
    and a later feed row beats an earlier one. Merging the same feed twice
    changes nothing.
    """
    cols = PATIENT.fieldNames()
    stored = snapshot.select(*cols, F.lit(0).alias("_src"), F.lit(0).cast("bigint").alias("_seq"))
    incoming = feed.select(*cols, F.lit(1).alias("_src"), F.col("feed_seq").cast("bigint").alias("_seq"))
    rank = F.struct(F.coalesce("updated_at", "created_at").alias("t"), F.col("_src"), F.col("_seq"))
    merged = stored.unionByName(incoming).groupBy("hn").agg(F.max_by(F.struct(*cols), rank).alias("row"))
    return merged.select(*[F.col(f"row.{c}").alias(c) for c in cols])
