"""Headed CSV files: read with per-file header binding, write with quoting.

Spark's CSV reader applies one header to every file of a read.  Uploads
differ in column order and extras from file to file, so :func:`scan_csv`
reads all files by position in one scan, finds each file's header with one
distributed pass over first lines, and binds the columns of each row by the
names in its own file's header.  Quoted fields may hold line breaks, and
header names may be quoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.functions.text import null_if_token
from nutrilake.operators import contracts
from nutrilake.sources.uploads import KEEPS_OPEN, OPENS_FIELD

READ_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
                "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": "", "emptyValue": "", "maxCharsPerColumn": "-1"}
FOLDER_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
OPEN_QUOTE = "ends inside a quoted field"


def header_names(line: Column) -> Column:
    """The names in a header line, without the quotes around them."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
                       .otherwise(f))


def text_lines(spark: SparkSession, paths: str | Sequence[str], options: dict | None = None) -> DataFrame:
    """``file_path``, ``at`` (ascending within a file) and ``value`` of every line.

    Text splits are read in order and ``monotonically_increasing_id`` grows within a task.
    """
    return spark.read.options(**(options or {})).text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row")).alias("at"), "value")


def file_headers(spark: SparkSession, paths: str | Sequence[str], options: dict | None = None) -> DataFrame:
    """One row per file: ``file_path`` and its header names."""
    first = text_lines(spark, paths, options).filter("at.split = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("line"))
    return first.select("file_path", header_names(F.col("line")).alias("header"))


def cut_off_files(spark: SparkSession, paths: str | Sequence[str], options: dict | None = None) -> DataFrame:
    """``file_path`` of the files that end inside a quoted field.

    By itself a line either fixes whether a field is open after it, keeps that or turns it round. The
    last fixed state and the number of turns after it say how a file ends, so no file is read in order.
    """
    line = F.col("value")
    quoted = (text_lines(spark, paths, options).filter(line.contains('"'))
              .select("file_path", "at", line.rlike(OPENS_FIELD).alias("outside"), line.rlike(KEEPS_OPEN).alias("inside")))
    fixes = F.col("outside") == F.col("inside")
    fixed = quoted.groupBy("file_path").agg(F.max(F.when(fixes, F.struct("at", "outside"))).alias("fixed"))
    turns = F.count_if(F.col("outside") & ~F.col("inside") & F.coalesce(F.col("at") > F.col("fixed.at"), F.lit(True)))
    ends = quoted.join(fixed, "file_path").groupBy("file_path", F.coalesce("fixed.outside", F.lit(False)).alias("open")).agg(
        (turns % 2 == 1).alias("turned"))
    return ends.filter(F.col("open") != F.col("turned")).select("file_path")


def scan_csv(spark: SparkSession, paths: str | Sequence[str], contract: dict[str, str], extras: Sequence[str] = (),
             strict: bool = False, options: dict | None = None) -> tuple[DataFrame, list[tuple[str, list[str]]]]:
    """Text rows of every file that has all contract columns, bound by its own header.

    Returns the rows (``source_file``, the contract columns and ``extras``,
    missing-value tokens as null) and the rejected files with their missing
    columns.  With ``strict`` a rejected file raises instead.
    """
    headers = file_headers(spark, paths, options).withColumn(
        "missing", F.array_except(F.array(*[F.lit(c) for c in contract]), "header")).persist()
    rejected = [(r.file_path, list(r.missing)) for r in headers.filter("size(missing) > 0").collect()]
    if strict and rejected:
        detail = "; ".join(f"{p} lacks {', '.join(m)}" for p, m in rejected)
        raise contracts.ContractError(f"rejected CSV files: {detail}")
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    places = [f"c{i}" for i in range(width)]
    rows = (spark.read.options(**READ_OPTIONS, **(options or {})).schema(", ".join(f"{c} string" for c in places)).csv(paths)
            .select(F.col("_metadata.file_path").alias("file_path"), F.array(*places).alias("_fields")))
    bound = [null_if_token(F.get("_fields", (F.array_position("header", F.lit(n)) - 1).cast("int"))).alias(n)
             for n in (*contract, *extras)]
    accepted = headers.filter("size(missing) = 0").select("file_path", "header")
    return rows.join(accepted, "file_path").select(F.col("file_path").alias("source_file"), *bound), rejected


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files in the new folder ``path``; nulls as empty fields, quoting with doubled inner quotes, spaces kept."""
    (df.write.option("header", True).option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
