"""Reads that serve the published report: one client, one page, the summary, a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutrilake.operators.reports import REPORT_COLUMNS, sort_rows

PAGE_ORDER = [c for c in REPORT_COLUMNS if c != "week_processed"]


def user_report(report: DataFrame, user_id: str) -> DataFrame:
    """Every report row of exactly ``user_id`` (a pushed-down equality filter)."""
    return report.filter(F.col("user_id") == user_id)


def report_page(report: DataFrame, page_size: int = 100, page_offset: int = 0) -> DataFrame:
    """Rows ``page_offset + 1 .. page_offset + page_size`` of the report in a stable order.

    Order: user_id, then the other columns, ascending with nulls last.
    Spark runs ``orderBy.offset.limit`` as a top-(offset + size) per task,
    so a page never sorts the whole report; positions are numbered within
    the (small) page.
    """
    order = [F.col(c).asc_nulls_last() for c in PAGE_ORDER]
    page = report.orderBy(*order).offset(page_offset).limit(page_size)
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(page_offset)
    return page.select(pos.cast("bigint").alias("position"), *report.columns)


def file_positions(store, name: str) -> DataFrame:
    """Per file of the sorted table ``analytics.name`` the rows ``before`` it and its own ``rows``, stored with the table's version.

    Files in name order hold ascending rows, so the rows of all earlier files come before a file's own.
    """
    version, index = store.versions("analytics", name)[-1], f"{name}_positions"
    if store.exists("analytics", index):
        known = store.read("analytics", index).filter(F.col("version") == version)
        if not known.isEmpty():
            return known
    counts = store.read("analytics", name).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    in_order = Window.orderBy("file")
    return store.overwrite(counts.select(F.lit(version).alias("version"), "file", "rows",
                                         (F.sum("rows").over(in_order) - F.col("rows")).alias("before")), "analytics", index)


def stored_page(store, name: str, page_size: int = 100, page_offset: int = 0) -> DataFrame:
    """:func:`report_page` of the table ``analytics.name``, stored sorted by user_id, from the files that hold the page.

    Equal user ids lie in one file, so the order within the files completes the order of the table.
    """
    index = file_positions(store, name)
    held = (F.col("before") < page_offset + page_size) & (F.col("before") + F.col("rows") > page_offset)
    files = index.filter(held).orderBy("file").collect()
    table = store.read("analytics", name)
    if not files:
        return report_page(table.limit(0), page_size)
    folder = f"{store.path('analytics', name)}/{files[0].version}"
    rows = store.spark.read.schema(table.schema).parquet(*[f"{folder}/{f.file}" for f in files])
    before = files[0].before
    page = report_page(rows, page_size, page_offset - before)
    return page.withColumn("position", F.col("position") + before)


def read_insights(store) -> DataFrame:
    """The stored per-goal summary table, unchanged, ordered by goal (nulls last)."""
    return sort_rows(store.read("analytics", "company_insights"), "goal")


def export_csv(report: DataFrame, path: str, sort_by: str = "user_id") -> None:
    """Headed CSV files in the new folder ``path``, sorted by ``sort_by`` (nulls last) across part files in name order.

    Nulls are empty fields; fields with a comma, quote or line break are
    quoted with inner quotes doubled.
    """
    (report.orderBy(F.col(sort_by).asc_nulls_last())
           .write.option("header", True).option("quote", '"').option("escape", '"')
           .option("nullValue", "").option("emptyValue", '""')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))


def read_csv_report(spark, path: str, schema) -> DataFrame:
    """Read exported CSV files back with the report's column types.

    An unquoted empty field is null and a quoted empty field is an empty
    text: the null marker is set to a character that never appears, so only
    truly empty fields match the reader's null rule.
    """
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).csv(path))
