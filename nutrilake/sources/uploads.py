"""CSV uploads that arrive as text lines (``file_name, line_no, line, received_at``).

Each file is parsed on its own: line 1 is its header, later non-empty lines
are records.  Fields are split by Spark's CSV parser (``from_csv``, comma
separated, double-quote quoting with doubled inner quotes) into positional
strings, and each contract column is then bound **by header name** through
the file's header: a column's value is the field at the position its name
has in that file's header.  Reordered and extra columns are therefore
handled per file, and a file missing a required column is rejected whole.

The per-file header table is one row per file, joined to the lines by file
name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from nutrilake.functions.text import null_if_token
from nutrilake.operators import contracts

# Name markers of the two upload kinds.
KIND_MARKS = {"clients": "/clients_", "foodlog": "/foodlog_week_"}
KIND_CONTRACTS = {"clients": contracts.CLIENT_CONTRACT, "foodlog": contracts.LOG_CONTRACT}
KIND_EXTRAS = {"clients": contracts.CLIENT_EXTRA, "foodlog": contracts.LOG_EXTRA}
WEEK_PATTERN = r"/(?:clients|foodlog_week)_([0-9]{4}-[0-9]{2}-[0-9]{2})"

# The inside of a quoted field up to its closing quote; a whole field; and
# lines after which a quoted field stays open, by how they start.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED}"[^,]*+|[^",][^,]*+)?'
OPENS_FIELD = rf'^(?:{FIELD},)*+"{QUOTED}\z'
KEEPS_OPEN = rf'^{QUOTED}(?:\z|"[^,]*+,(?:{FIELD},)*+"{QUOTED}\z)'

CHECK_COLUMNS = ["file_name", "kind", "week_start", "received_at", "data_lines",
                 "missing_columns", "extra_columns", "accepted", "days_after_week"]


def kind_of(file_name: Column) -> Column:
    """'clients' or 'foodlog' from the file name; null for other files."""
    return (F.when(file_name.contains(KIND_MARKS["clients"]), F.lit("clients"))
             .when(file_name.contains(KIND_MARKS["foodlog"]), F.lit("foodlog")))


def week_of(file_name: Column) -> Column:
    """The Monday in the file name, as a date."""
    return F.to_date(F.nullif(F.regexp_extract(file_name, WEEK_PATTERN, 1), F.lit("")), "yyyy-MM-dd")


def site_of(file_name: Column) -> Column:
    """The folder part of the file name before its last '/'."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def _required(kind: Column) -> Column:
    c = F.array(*[F.lit(x) for x in contracts.CLIENT_COLUMNS])
    f = F.array(*[F.lit(x) for x in contracts.LOG_COLUMNS])
    return F.when(kind == "clients", c).when(kind == "foodlog", f)


def file_check(lines: DataFrame) -> DataFrame:
    """One row per file: kind, week, arrival, data lines and header check.

    One aggregation over the lines (partial aggregation per task, so a huge
    file costs no more than a small one) yields each file's header line,
    its non-empty data lines and its arrival time.
    """
    per_file = lines.groupBy("file_name").agg(
        # collect_list keeps the plan hash-based (a string max would sort every line)
        F.get(F.collect_list(F.when(F.col("line_no") == 1, F.col("line"))), F.lit(0)).alias("_header_line"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"),
        F.max("received_at").alias("received_at"),
    )
    kind = kind_of(F.col("file_name"))
    header = F.split(F.coalesce(F.col("_header_line"), F.lit("")), ",", -1)
    required = _required(kind)
    week = week_of(F.col("file_name"))
    due = F.to_timestamp_ntz(F.date_format(F.date_add(week, 7), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
    late_seconds = F.timestamp_diff("SECOND", due, F.col("received_at").cast("timestamp_ntz"))
    out = per_file.select(
        "file_name",
        kind.alias("kind"),
        week.alias("week_start"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        "data_lines",
        F.array_sort(F.array_except(required, header)).alias("missing_columns"),
        F.array_sort(F.array_except(header, required)).alias("extra_columns"),
        header.alias("header"),
        F.floor(late_seconds / 86400.0).cast("bigint").alias("days_after_week"),
    )
    return out.withColumn("accepted", F.size("missing_columns") == 0)


def header_check(lines: DataFrame) -> DataFrame:
    """``file_check`` without ``data_lines``, from first lines alone, so that a scan skips all others.

    A file whose first line has not arrived is absent.
    """
    return file_check(lines.filter(F.col("line_no") == 1)).drop("data_lines")


def accepted_files(check: DataFrame, kind: str) -> DataFrame:
    return check.filter((F.col("kind") == kind) & F.col("accepted"))


def split_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of ``files`` with their fields as a positional string array.

    Output: file_name, line_no, received_at, week_start, header, fields.
    """
    width = files.agg(F.max(F.size("header"))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    records = (lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
                    .select("file_name", "line_no",
                            F.from_csv(F.col("line"), schema, options).alias("_f")))
    hdr = files.select("file_name", "header", "week_start", "received_at")
    joined = records.join(hdr, "file_name")
    fields = F.array(*[F.col(f"_f.c{i}") for i in range(width)])
    return joined.select("file_name", "line_no", "received_at", "week_start", "header",
                         fields.alias("fields"))


def place_in_records(lines: DataFrame) -> DataFrame:
    """``lines`` with ``starts_at``, the first line of the record each belongs to, and ``cut_off``,
    true for all lines of a file that ends inside a quoted field.

    Whether a line starts inside a quoted field follows from the lines
    before it.  By itself a line either fixes the state after it, keeps it or
    turns it round, so the state is the last fixed one, turned as often as
    later lines say: two running aggregates instead of a parse from the top.
    Empty lines outside quotes belong to the record before them.
    """
    so_far = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_name").orderBy("line_no")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    outside, inside = F.col("line").rlike(OPENS_FIELD), F.col("line").rlike(KEEPS_OPEN)
    turned = F.col("_turns") % 2 == 1
    fixed = F.when(F.col("_outside") == F.col("_inside"), F.col("_outside") != turned)
    state = F.coalesce(F.last(fixed, ignorenulls=True).over(so_far), F.lit(False)) != turned
    starts = ~F.coalesce(F.lag("_open").over(before), F.lit(False)) & (F.col("line") != "")
    return (lines.withColumn("_outside", outside).withColumn("_inside", inside)
                 .withColumn("_turns", F.count_if(F.col("_outside") & ~F.col("_inside")).over(so_far))
                 .withColumn("_open", state)
                 .withColumn("_start", F.when(starts, F.col("line_no")))
                 .withColumn("starts_at", F.last("_start", ignorenulls=True).over(so_far))
                 .withColumn("cut_off", F.last("_open").over(whole))
                 .withColumn("_blank", (F.col("line") == "") & ~F.coalesce(F.lag("_open").over(before), F.lit(False)))
                 .filter(~F.col("_blank"))
                 .select(*lines.columns, "starts_at", "cut_off"))


def joined_records(placed: DataFrame) -> DataFrame:
    """One line per record of the files that are not cut off, its lines joined by line feeds."""
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (placed.filter(~F.col("cut_off")).groupBy("file_name", F.col("starts_at").alias("line_no"))
                  .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line"),
                       F.max("received_at").alias("received_at")))


def bind_by_name(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add one text column per name: the field under that header name, NA tokens as null."""
    cols = []
    for name in names:
        pos = F.array_position(F.col("header"), F.lit(name))
        cols.append(null_if_token(F.get(F.col("fields"), (pos - 1).cast("int"))).alias(name))
    return records.select("file_name", "line_no", "received_at", "week_start", *cols)


def parse_uploads(lines: DataFrame, kind: str, check: DataFrame | None = None) -> DataFrame:
    """Text records of the accepted files of ``kind``, bound by name, not cast.

    Columns: source_file, line_no, received_at, week_start, the contract
    columns and the kind's extra column, all strings.
    """
    check = check if check is not None else header_check(lines)
    files = accepted_files(check, kind)
    mark = KIND_MARKS[kind]
    kind_lines = lines.filter(F.col("file_name").contains(mark))
    names = [*KIND_CONTRACTS[kind], KIND_EXTRAS[kind]]
    bound = bind_by_name(split_records(kind_lines, files), names)
    return bound.withColumnRenamed("file_name", "source_file")


def typed_with_audit(text_rows: DataFrame, kind: str, columns: Sequence[str], name: str):
    """Typed ``columns`` of parsed rows and an :class:`Observation` filled when they are written.

    The observation holds the row count and, per column, the values that
    failed to cast and the nulls after casting.  It is computed in the same
    pass as the write, so the audit costs no extra scan.
    """
    contract = KIND_CONTRACTS[kind]
    typed = [c for c, t in contract.items() if t != "string"]
    values = [contracts.cast_text(F.col(c), contract[c]).alias(c) if c in typed else F.col(c)
              for c in text_rows.columns]
    flags = [contracts.cast_fails(F.col(c), contract[c]).alias(f"_fail_{c}") for c in typed]
    obs = Observation(name)
    audited = text_rows.select(*values, *flags).observe(
        obs, F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"_fail_{c}")).alias(f"cast_failures_{c}") for c in typed],
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns])
    return audited.select(*columns), obs


def typed_uploads(text_rows: DataFrame, kind: str) -> DataFrame:
    """Cast the contract columns of parsed text rows; failures become null."""
    return contracts.cast_to_contract(text_rows, KIND_CONTRACTS[kind])


def cast_failures(text_rows: DataFrame, kind: str) -> DataFrame:
    """One row per present value that fails its contract type."""
    contract = KIND_CONTRACTS[kind]
    typed = [c for c, t in contract.items() if t != "string"]
    candidates = F.array(*[
        F.when(contracts.cast_fails(F.col(c), contract[c]),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in typed])
    return (text_rows.select(F.col("source_file").alias("file_name"), "line_no",
                             F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("_f"))
                     .select("file_name", "line_no", "_f.column_name", "_f.raw_value"))
