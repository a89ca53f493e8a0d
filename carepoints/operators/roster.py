"""Doctors, positions, department tags and work groups.

Department tags are comma-separated codes stored on positions and doctors.
They are matched three ways, each deliberately: as an exact token of the
whole-trimmed value (position lookup), as a loose substring (activity
filter), and token by token after trimming each one (assignment and sync).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepoints.functions import constants as C
from carepoints.functions import expr as X
from carepoints.operators.ordering import number_within
from carepoints.operators.ratecard import next_id_base
from carepoints.schemas import TS, WORK_GROUP, WORK_GROUP_MEMBER
from carepoints.session import stored


def active_doctors(doctor: DataFrame) -> DataFrame:
    """Doctors whose active flag is exactly 'Y'."""
    return doctor.where(F.col("active") == F.lit("Y")).select("code", "name", "position_id")


def doctor_name_search(doctor: DataFrame, text: str) -> DataFrame:
    """Active doctors whose name contains ``text`` ignoring case (literal; '' keeps all)."""
    active = active_doctors(doctor)
    if not text:
        return active
    return active.where(F.lower(F.col("name")).contains(F.lower(F.lit(text))))


def position_list(positions: DataFrame) -> DataFrame:
    return positions.select("id", "name", X.trim_spaces("hos_guid").alias("hos_guid"))


def positions_in_department(positions: DataFrame, dept: str) -> DataFrame:
    """Positions whose whole-trimmed tags hold ``dept`` as an exact token."""
    return positions.where(X.has_exact_tag("hos_guid", dept)).select(
        "id", "name", X.trim_spaces("hos_guid").alias("hos_guid")
    )


def _id_frame(spark: SparkSession, ids: Iterable[int], name: str) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.IntegerType())])
    return spark.createDataFrame([(int(i),) for i in sorted(set(ids))], schema)


def affected_positions(positions: DataFrame, dept: str, selected: Iterable[int]) -> DataFrame:
    """Ids of positions holding ``dept`` before a change, plus the selected ids (existing or not)."""
    before = positions_in_department(positions, dept).select(F.col("id").alias("position_id"))
    chosen = _id_frame(positions.sparkSession, selected, "position_id")
    return before.unionByName(chosen).distinct()


def assign_department(positions: DataFrame, dept: str, selected: Iterable[int]) -> DataFrame:
    """Move ``dept`` onto the selected positions: remove it from every position, append it to the chosen.

    A position whose tags do not change keeps its stored value exactly;
    unknown selected ids are ignored. Running it twice gives the same table.
    """
    ids = sorted(set(int(i) for i in selected))
    kept = F.filter(X.tag_tokens("hos_guid"), lambda t: t != F.lit(dept))
    step1 = X.join_tokens_or_null(kept)
    unchanged = F.coalesce(step1, F.lit("")) == F.coalesce(X.trim_spaces("hos_guid"), F.lit(""))
    after_removal = F.when(unchanged, F.col("hos_guid")).otherwise(step1)
    chosen = F.col("id").isin(ids) if ids else F.lit(False)
    appended = F.array_join(F.array_append(kept, F.lit(dept)), ",")
    return positions.select("id", "name", F.when(chosen, appended).otherwise(after_removal).alias("hos_guid"))


def sync_doctor_departments(doctor: DataFrame, next_positions: DataFrame, affected: DataFrame) -> DataFrame:
    """Copy canonical tags (valid codes 1-8, sorted, repeats kept; none gives NULL) from affected
    positions to their doctors. Returns every doctor with code, hos_guid and a ``synced`` flag."""
    canon = next_positions.join(affected.select(F.col("position_id").alias("id")), "id").select(
        F.col("id").alias("position_id"),
        X.join_tokens_or_null(X.canonical_department_tokens("hos_guid")).alias("canonical"),
        F.lit(True).alias("synced"),
    )
    joined = doctor.join(canon, "position_id", "left")
    synced = F.coalesce(F.col("synced"), F.lit(False))
    return joined.select(
        "code",
        F.when(synced, F.col("canonical")).otherwise(F.col("hos_guid")).alias("hos_guid"),
        synced.alias("synced"),
    )


def synced_doctor_table(doctor: DataFrame, sync: DataFrame) -> DataFrame:
    """The next doctor table: only hos_guid changes."""
    tags = sync.select("code", F.col("hos_guid").alias("_next"))
    return doctor.join(tags, "code", "left").select(
        "code", "name", "position_id", "active", F.col("_next").alias("hos_guid")
    )


def top_department_tags(doctor: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent raw tag strings among doctors (NULL and '' left out)."""
    counts = doctor.where(F.col("hos_guid").isNotNull() & (F.col("hos_guid") != "")).groupBy("hos_guid").agg(
        F.count(F.lit(1)).alias("doctor_count")
    )
    w = Window.orderBy(F.desc("doctor_count"), F.asc("hos_guid"))
    top = counts.orderBy(F.desc("doctor_count"), F.asc("hos_guid")).limit(k)
    return top.withColumn("rank", F.row_number().over(w))


def doctors_with_activity(
    lines: DataFrame,
    rates: DataFrame,
    doctor: DataFrame,
    positions: DataFrame,
    date_from=None,
    date_to=None,
    dept: str | None = None,
) -> DataFrame:
    """Distinct (code, name) of doctors with any rated service line, optionally in a period and department.

    Dates apply only when both are given. The department test is a loose
    substring match on the position's trimmed tags; department '1' means no test.
    """
    period = lines
    if date_from is not None and date_to is not None:
        period = lines.where(F.col("vstdate").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))
    rated = rates.where(F.col("icode").isNotNull()).select("icode").distinct()
    active_codes = period.select("icode", "doctor").join(rated, "icode", "left_semi").select(
        F.col("doctor").alias("code")
    ).distinct()
    doctors = doctor.where(F.col("code").isNotNull() & F.col("name").isNotNull())
    if dept and dept != C.DEPARTMENT_CODES["doctor"]:
        in_dept = positions.where(X.has_tag_substring("hos_guid", dept)).select(F.col("id").alias("position_id"))
        doctors = doctors.join(in_dept, "position_id", "left_semi")
    return doctors.join(active_codes, "code", "left_semi").select("code", "name").distinct()


def doctor_roster(
    doctor: DataFrame, members: DataFrame, group_id: int | None = None, position_ids: Iterable[int] | None = None
) -> DataFrame:
    """Active doctors narrowed to one work group's members and to positions (empty means no filter)."""
    roster = active_doctors(doctor)
    if group_id is not None:
        codes = members.where(F.col("group_id") == F.lit(group_id)).select(F.col("doctor_code").alias("code"))
        roster = roster.join(codes, "code", "left_semi")
    ids = sorted(set(position_ids or []))
    if ids:
        roster = roster.where(F.col("position_id").isin(ids))
    return roster


def active_departments(doctor: DataFrame) -> DataFrame:
    """Department codes carried by active doctors' tags, with the staff category each code stands for, ordered by name."""
    spark = doctor.sparkSession
    names = spark.createDataFrame(
        [(code, name) for name, code in C.DEPARTMENT_CODES.items()], "depcode string, depname string"
    )
    held = doctor.where(F.col("active") == F.lit("Y"))
    codes = held.select(F.explode(F.array_distinct(X.canonical_department_tokens("hos_guid"))).alias("depcode")).distinct()
    return codes.join(F.broadcast(names), "depcode").select("depcode", "depname").orderBy("depname", "depcode")


def group_members(members: DataFrame, group_id: int) -> DataFrame:
    """A group's stored member rows as (code, name)."""
    return members.where(F.col("group_id") == F.lit(group_id)).select(
        F.col("doctor_code").alias("code"), F.col("doctor_name").alias("name")
    )


def group_sizes(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Every group with its member count (0 for empty groups)."""
    counts = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("doctor_count"))
    return groups.join(counts, groups["id"] == counts["group_id"], "left").select(
        "id", "name", "note", "created_at", F.coalesce("doctor_count", F.lit(0)).cast("bigint").alias("doctor_count")
    )


def _with_member_count(groups: DataFrame, members: DataFrame) -> DataFrame:
    sized = group_sizes(groups, members)
    return sized.withColumnRenamed("doctor_count", "member_count")


def create_work_groups(groups: DataFrame, members: DataFrame, batch: DataFrame, now: dt.datetime):
    """Add groups with new ids (continuing in batch order) and their members.

    ``batch`` has ``batch_no``, ``name``, ``note`` and ``doctors`` (array of
    (code, name)). An empty note is stored as NULL; a code repeated within one
    list keeps its first entry. Returns (new groups with member_count, next
    groups, next members).
    """
    numbered = number_within(batch, [], [F.col("batch_no").asc()], name="_g")
    group_base = next_id_base(groups, "id")
    new_groups = numbered.select(
        "batch_no",
        (group_base + F.col("_g")).cast("int").alias("id"),
        "name",
        X.blank_to_null("note").alias("note"),
        F.lit(now).cast(TS).alias("created_at"),
        "doctors",
    )
    listed = new_groups.select("id", "batch_no", F.posexplode_outer("doctors").alias("pos", "doctor")).where(
        F.col("doctor").isNotNull()
    )
    firsts = listed.groupBy("id", "batch_no", F.col("doctor.code").alias("doctor_code")).agg(
        F.min_by(F.struct("pos", F.col("doctor.name").alias("doctor_name")), F.col("pos")).alias("first")
    )
    ordered = number_within(firsts, [], [F.col("batch_no").asc(), F.col("first.pos").asc()], name="_m")
    member_base = next_id_base(members, "id")
    new_members = ordered.select(
        (member_base + F.col("_m")).cast("int").alias("id"),
        F.col("id").alias("group_id"),
        "doctor_code",
        F.col("first.doctor_name").alias("doctor_name"),
    )
    group_rows = new_groups.select(*WORK_GROUP.fieldNames())
    next_groups = groups.select(*WORK_GROUP.fieldNames()).unionByName(group_rows)
    next_members = members.select(*WORK_GROUP_MEMBER.fieldNames()).unionByName(new_members)
    counts = new_members.groupBy("group_id").agg(F.count(F.lit(1)).alias("member_count"))
    created = group_rows.join(counts, group_rows["id"] == counts["group_id"], "left").select(
        "id", "name", "note", "created_at", F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count")
    )
    return created, next_groups, next_members


def update_work_groups(groups: DataFrame, members: DataFrame, changes: DataFrame):
    """Apply renames and membership replacements in ``seq`` order.

    ``changes`` has ``seq``, ``id``, ``name``, ``note`` and ``doctors`` (NULL:
    keep members; empty: remove all). A non-empty name replaces the name and
    the note (NULL when no note is sent). Unknown ids do nothing. New member
    ids continue from the largest member id, in change then list order.
    Returns (groups with member_count, next groups, next members).
    """
    known = changes.join(groups.select("id"), "id", "left_semi")
    renames = (
        known.where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("id")
        .agg(F.max_by(F.struct("name", "note"), F.col("seq")).alias("rename"))
    )
    lists = (
        known.where(F.col("doctors").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("seq", "doctors"), F.col("seq")).alias("list"))
    )
    next_groups = groups.join(renames, "id", "left").select(
        "id",
        F.when(F.col("rename").isNotNull(), F.col("rename.name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("rename").isNotNull(), F.col("rename.note")).otherwise(F.col("note")).alias("note"),
        "created_at",
    )
    replaced = lists.select(F.col("id").alias("group_id"))
    kept_members = members.join(replaced, "group_id", "left_anti")
    listed = lists.select(
        F.col("id").alias("group_id"), F.col("list.seq").alias("seq"), F.posexplode("list.doctors").alias("pos", "doctor")
    )
    ordered = number_within(listed, [], [F.col("seq").asc(), F.col("pos").asc()], name="_m")
    fresh = ordered.select(
        (next_id_base(members, "id") + F.col("_m")).cast("int").alias("id"),
        "group_id",
        F.col("doctor.code").alias("doctor_code"),
        F.col("doctor.name").alias("doctor_name"),
    )
    next_members = kept_members.select(*WORK_GROUP_MEMBER.fieldNames()).unionByName(fresh)
    return _with_member_count(next_groups, next_members), next_groups, next_members


def delete_work_groups(groups: DataFrame, members: DataFrame, ids: Iterable[int]):
    """Remove groups and every member row of them; unknown ids are ignored.

    Returns (remaining groups with member_count, next groups, next members).
    """
    gone = _id_frame(groups.sparkSession, ids, "id")
    next_groups = groups.join(gone, "id", "left_anti")
    next_members = members.join(gone.withColumnRenamed("id", "group_id"), "group_id", "left_anti")
    return _with_member_count(next_groups, next_members), next_groups, next_members


def _canonical_or_null(tags: str) -> Column:
    return X.join_tokens_or_null(X.canonical_department_tokens(tags))


def apply_department_assignments(positions: DataFrame, doctor: DataFrame, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables of positions and doctors after many assignments, as if each had been made alone, by rising ``seq``.

    ``assignments`` has seq, dept and selected (position ids; unknown ones are ignored). The second table has every
    doctor's code, position_id, position_tags, hos_guid and the number of assignments that synced it (``syncs``).

    The order matters only among assignments of the same department: its last one decides who holds it. So a
    position's next tags are the ones that no assignment names, then the departments that it was selected for last, in that order.
    A position is affected when it is selected, or held the department until then: either since the assignment before, or from the start.
    """
    turn = Window.partitionBy("dept").orderBy("seq")
    turns = assignments.select("seq", "dept", F.array_distinct("selected").alias("selected"), F.row_number().over(turn).alias("turn"))
    turns = stored(turns, "assignments")
    depts = turns.groupBy("dept").agg(F.max("turn").alias("turns"), F.min("seq").alias("first_seq"))
    first = turns.agg(F.min("seq")).first()[0]
    if first is None:
        kept = doctor.join(positions.select(F.col("id").alias("position_id"), F.col("hos_guid").alias("position_tags")), "position_id", "left")
        return positions, kept.select("code", "position_id", "position_tags", "hos_guid", F.lit(0).cast("long").alias("syncs"))

    chosen = turns.select("seq", "dept", "turn", F.explode("selected").alias("id")).join(positions.select("id"), "id", "left_semi")
    following = F.lead("turn").over(Window.partitionBy("id", "dept").orderBy("turn"))
    # Selected, and lost again at the next assignment of the department unless that selects it too.
    held = chosen.withColumn("next", following).join(depts, "dept")
    lost = F.col("turn") < F.col("turns")
    lost = (lost & (F.col("next").isNull() | (F.col("next") > F.col("turn") + 1))).cast("long")
    selections = held.groupBy("id", "dept").agg(
        F.sum(1 + lost).alias("syncs"), F.min("turn").alias("from_turn"),
        F.max_by(F.when(F.col("turn") == F.col("turns"), F.col("seq")), "turn").alias("holds_since"),
    )

    # Tags that a position held from the start go at the first assignment of their department that doesn't select it.
    named = depts.agg(F.collect_list(F.struct("dept", "first_seq")).alias("named"))
    tokens = positions.select("id", "hos_guid", X.tag_tokens("hos_guid").alias("tokens")).join(F.broadcast(named))
    dept_names = F.transform("named", lambda d: d["dept"])
    whole = F.concat(F.lit(","), F.coalesce(X.trim_spaces("hos_guid"), F.lit("")), F.lit(","))
    opening = F.filter(
        "named",
        # The very first assignment sees the tags as they were typed, later ones without stray blanks.
        lambda d: F.when(d["first_seq"] == first, whole.contains(F.concat(F.lit(","), d["dept"], F.lit(",")))).otherwise(F.array_contains("tokens", d["dept"])),
    )
    starts = tokens.select("id", F.explode(opening).alias("d")).select("id", F.col("d.dept").alias("dept"))
    starting = starts.join(selections.where("from_turn = 1").select("id", "dept"), ["id", "dept"], "left_anti").groupBy("id").agg(
        F.count(F.lit(1)).alias("starting")
    )
    gained = selections.groupBy("id").agg(
        F.sum("syncs").alias("selecting"),
        F.array_sort(F.collect_list(F.when(F.col("holds_since").isNotNull(), F.struct("holds_since", "dept")))).alias("gained"),
    )
    changed = tokens.join(gained, "id", "left").join(starting, "id", "left")
    rest = F.filter("tokens", lambda t: ~F.array_contains(dept_names, t))
    result = X.join_tokens_or_null(F.concat(rest, F.coalesce(F.transform("gained", lambda g: g["dept"]), F.array().cast("array<string>"))))
    # Tags that no assignment touched stay as they were typed, unless blanks or empty tags go.
    untouched = (F.size(rest) == F.size("tokens")) & F.col("selecting").isNull()
    same = untouched & (F.coalesce(result, F.lit("")) == F.coalesce(X.trim_spaces("hos_guid"), F.lit("")))
    tags = changed.select(
        "id",
        F.when(same, F.col("hos_guid")).otherwise(result).alias("position_tags"),
        (F.coalesce("selecting", F.lit(0)) + F.coalesce("starting", F.lit(0))).cast("long").alias("syncs"),
    )
    tags = stored(tags, "position-tags")
    next_positions = positions.join(tags, "id", "left").select("id", "name", F.col("position_tags").alias("hos_guid"))
    synced = doctor.join(tags.withColumnRenamed("id", "position_id"), "position_id", "left").select(
        "code",
        "position_id",
        "position_tags",
        F.when(F.col("syncs") > 0, _canonical_or_null("position_tags")).otherwise(F.col("hos_guid")).alias("hos_guid"),
        F.coalesce("syncs", F.lit(0)).cast("long").alias("syncs"),
    )
    return next_positions, synced
