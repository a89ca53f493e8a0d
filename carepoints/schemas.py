"""Declared schemas of every table the engine reads or writes.

Codes are strings so leading zeros survive. Timestamps are wall-clock
(``TIMESTAMP_NTZ``). Points carry three decimals, prices two.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.DecimalType(15, 3)
PRICE = T.DecimalType(15, 2)
POINT_SUM = T.DecimalType(25, 3)
LOG_POINT = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SERVICE_LINES = _schema(
    ("vn", T.StringType()),
    ("hn", T.StringType()),
    ("icode", T.StringType()),
    ("qty", T.IntegerType()),
    ("unitprice", PRICE),
    ("vstdate", T.DateType()),
    ("vsttime", T.StringType()),
    ("rxdatetime", TS),
    ("doctor", T.StringType()),
    ("income", T.StringType()),
)

PATIENT = _schema(
    ("hn", T.StringType()),
    ("cid", T.StringType()),
    ("pname", T.StringType()),
    ("fname", T.StringType()),
    ("lname", T.StringType()),
    ("birthdate", T.DateType()),
    ("sex", T.StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

CATALOG = _schema(
    ("icode", T.StringType()),
    ("name", T.StringType()),
    ("income", T.StringType()),
    ("istatus", T.StringType()),
    ("unitprice", PRICE),
)

INCOME = _schema(
    ("income", T.StringType()),
    ("name", T.StringType()),
    ("income_group", T.StringType()),
)

DOCTOR = _schema(
    ("code", T.StringType()),
    ("name", T.StringType()),
    ("position_id", T.IntegerType()),
    ("active", T.StringType()),
    ("hos_guid", T.StringType()),
)

POSITION = _schema(
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("hos_guid", T.StringType()),
)

RATE_CARD = _schema(
    ("p4p_items_point_id", T.IntegerType()),
    ("icode", T.StringType()),
    ("p4p_items_type_id", T.IntegerType()),
    ("point", POINT),
    ("istatus", T.StringType()),
    ("income", T.StringType()),
    ("begin_date", T.DateType()),
    ("finish_date", T.DateType()),
    ("update_datetime", TS),
)

WORKSHEET = _schema(
    ("income_name", T.StringType()),
    ("icode", T.StringType()),
    ("meaning", T.StringType()),
    ("price", PRICE),
    ("point_old", POINT),
    ("point_new", POINT),
    ("icd9cm", T.StringType()),
)

AUDIT_LOG = _schema(
    ("p4p_point_log_id", T.LongType()),
    ("icode", T.StringType()),
    ("point_old", POINT),
    ("point_new", POINT),
    ("update_datetime", TS),
    ("officer_id", T.IntegerType()),
    ("officer_name", T.StringType()),
)

WORKSHEET_LOG = _schema(
    ("id", T.LongType()),
    ("icode", T.StringType()),
    ("meaning", T.StringType()),
    ("income_name", T.StringType()),
    ("old_point", LOG_POINT),
    ("new_point", LOG_POINT),
    ("changed_by", T.StringType()),
    ("changed_at", TS),
)

RATE_EDITS = _schema(
    ("seq", T.LongType()),
    ("ts", TS),
    ("icode", T.StringType()),
    ("point", POINT),
    ("has_point", T.BooleanType()),
    ("istatus", T.StringType()),
    ("has_istatus", T.BooleanType()),
    ("officer_id", T.IntegerType()),
    ("officer_name", T.StringType()),
)

WORKSHEET_EDITS = _schema(
    ("seq", T.LongType()),
    ("ts", TS),
    ("icode", T.StringType()),
    ("point_new", POINT),
    ("officer_id", T.IntegerType()),
    ("officer_name", T.StringType()),
)

WORK_GROUP = _schema(
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("note", T.StringType()),
    ("created_at", TS),
)

WORK_GROUP_MEMBER = _schema(
    ("id", T.IntegerType()),
    ("group_id", T.IntegerType()),
    ("doctor_code", T.StringType()),
    ("doctor_name", T.StringType()),
)

OFFICER = _schema(
    ("officer_id", T.IntegerType()),
    ("officer_login_name", T.StringType()),
    ("officer_name", T.StringType()),
    ("officer_active", T.StringType()),
)

DEPARTMENT = _schema(
    ("depcode", T.StringType()),
    ("department", T.StringType()),
    ("depcode_active", T.StringType()),
)

# Table name -> declared schema, for every table read by name.
TABLES: dict[str, T.StructType] = {
    "opitemrece": SERVICE_LINES,
    "patient": PATIENT,
    "nondrugitems": CATALOG,
    "income": INCOME,
    "doctor": DOCTOR,
    "doctor_position": POSITION,
    "p4p_doctor_point": RATE_CARD,
    "tmp_p4p_point": WORKSHEET,
    "p4p_point_log": AUDIT_LOG,
    "tmp_p4p_point_log": WORKSHEET_LOG,
    "p4p_point_edit": RATE_EDITS,
    "p4p_work_group": WORK_GROUP,
    "p4p_work_group_doctor": WORK_GROUP_MEMBER,
    "officer": OFFICER,
    "kskdepartment": DEPARTMENT,
}

# The point tables this engine owns; setup checks them against these definitions.
OWNED_TABLES: dict[str, T.StructType] = {
    "p4p_doctor_point": RATE_CARD,
    "tmp_p4p_point": WORKSHEET,
    "p4p_point_log": AUDIT_LOG,
}
