"""CSV exports: the rate card as one file, and each doctor's statement as a file ready to hand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.functions import expr as X
from carepoints.schemas import POINT, TS

# CSV options that keep text exactly as it is: no trimming, inner quotes doubled.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
}

# An empty name is written as two quote marks, which a reader takes for an empty text by itself.
CSV_READ_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}

RATE_EXPORT_COLUMNS = ["row_no", "icode", "item_name", "income", "income_name", "point", "istatus", "update_datetime"]


def export_rate_card(rows: DataFrame, path: str) -> DataFrame:
    """Write the rate-card export rows as exactly one CSV file in the new folder ``path`` and read it back.

    The export of a rate card is bounded by the catalog, so one task writes
    the single file; rows are written in ``row_no`` order.
    """
    spark = rows.sparkSession
    rows.select(*RATE_EXPORT_COLUMNS).repartition(1).sortWithinPartitions("row_no").write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    schema = "row_no int, icode string, item_name string, income string, income_name string, point decimal(15,3), istatus string, update_datetime timestamp_ntz"
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
        .select(
            "row_no",
            "icode",
            "item_name",
            "income",
            "income_name",
            F.col("point").cast(POINT),
            "istatus",
            F.col("update_datetime").cast(TS),
        )
    )


# Records written as one row of the text writer. A doctor's file is made by one task, which only strings these together.
RECORDS_PER_BLOCK = 5000
STATEMENT_COLUMNS = ("ลำดับ", "วันที่", "HN", "ชื่อรายการ", "Income", "Point")


def _record(*cells: Column) -> Column:
    """The cells with commas between them. A cell with a comma, quote or line break stands in quotes, inner ones doubled."""
    quoted = [F.when(c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c) for c in cells]
    return F.concat_ws(",", *quoted)


def statement_records(statements: DataFrame, names: DataFrame, date_from, date_to) -> DataFrame:
    """Each statement file's records in order: sheet_name, record_no from 1, and the record's exact text.

    A file has a title with the doctor's name, the period, an empty record, the column heads, the numbered lines and the
    subtotal. ``statements`` has the rows of :func:`carepoints.operators.statements.statement_rows`;
    ``names`` has doctor_key, doctor_name, sheet_name and line_count.
    """
    period = F.concat(F.lit("วันที่ "), X.thai_date(F.lit(date_from).cast("date")), F.lit(" ถึง "), X.thai_date(F.lit(date_to).cast("date")))
    heads = [
        _record(F.concat(F.lit("รายงาน P4P - "), F.col("doctor_name"))),
        _record(period),
        F.lit(""),
        _record(*map(F.lit, STATEMENT_COLUMNS)),
    ]
    opening = names.select("sheet_name", F.posexplode(F.array(*heads)).alias("record_no", "record")).withColumn(
        "record_no", F.col("record_no") + 1
    )
    named = statements.join(names, "doctor_key")
    point, none = F.col("point").cast("string"), F.lit("")
    body = named.select(
        "sheet_name",
        F.when(F.col("is_subtotal"), F.col("line_count") + len(heads) + 1).otherwise(F.col("line_no") + len(heads)).cast("int").alias("record_no"),
        F.when(F.col("is_subtotal"), _record(none, none, none, none, F.concat(F.lit("รวม Point ("), F.col("doctor_name"), F.lit("):")), point))
        .otherwise(_record(F.col("line_no").cast("string"), F.col("date_th"), F.col("hn"), F.col("item"), F.col("income"), point))
        .alias("record"),
    )
    return opening.unionByName(body)


def export_statements(records: DataFrame, path: str) -> bool:
    """Write one folder per sheet name under the new folder ``path``, each with exactly one UTF-8 file of its records.

    Blocks of records are put in order and joined by as many tasks as there
    are blocks, so a doctor with very many lines costs one task no more than
    writing out finished blocks. Returns whether there was anything to write.
    """
    if records.isEmpty():
        return False
    block = F.floor((F.col("record_no") - 1) / RECORDS_PER_BLOCK)
    blocks = records.groupBy("sheet_name", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("record_no", "record"))).alias("rows"))
    texts = blocks.select("sheet_name", "block", F.array_join("rows.record", "\n").alias("value"))
    # Creating files takes longer than writing them here, so small data still gets all tasks.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartition(tasks, "sheet_name").sortWithinPartitions("sheet_name", "block").drop("block")
    ordered.write.mode("errorifexists").option("lineSep", "\n").partitionBy("sheet_name").text(path)
    return True
