"""Delivered HR CSV export files, held as one row per line.

A file is the lines of one ``file_name`` in ``line_no`` order.  When a file
was delivered more than once only its latest ``received_at`` delivery counts,
and a line written twice by a loader retry counts once.  A trailing carriage
return is removed from every line and a byte-order mark from the header;
blank lines are skipped.  Fields are split by Spark's CSV tokenizer (a field
in double quotes may hold commas) and map by position to the file's own
header; an eleventh field is ignored and missing fields are null.

Typing is explicit rather than left to the tokenizer: a field is null if it
is empty or ``""``, and a numeric field is null unless it is a plain number
of its type, so ``NA``, ``NaN``, ``"81,250"`` and padded numbers become null
while text keeps its spaces and case.

The lines table can be built from real files with :func:`read_export_files`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition_lens import schema as S
from attrition_lens.session import materialize

BOM = "﻿"
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A field after its comma: quoted, with inner quotes doubled, or plain.
_FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'

NUMERIC_TYPES = {S.EMPLOYEE_ID: "bigint", S.AGE: "int", S.EXPERIENCE: "int", S.SALARY: "double"}

# Export file names: "hr_export_", the export day as YYYYMMDD, a batch and a sequence number.
EXPORT_DAY_PATTERN = r"^hr_export_([0-9]{8})_"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Turn delivered CSV files into the lines table.

    Each file is read whole (export files are a few megabytes), split into
    lines and numbered from 1; ``received_at`` is the file's modification
    time.  One task per file, so files are read in parallel.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value"))
    parts = F.split(F.col("value"), "\n")
    # A final line break leaves an empty last element, which is not a line.
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)) \
             .otherwise(parts)
    return files.select("file_name", "received_at",
                        F.posexplode(parts).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "received_at")


def _with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without its carriage return, and without a byte-order mark on line 1."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return lines.withColumn("text", F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text))


def _fields(text: Column) -> Column:
    """All fields of a line, however many; an empty field is null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), F.lit(1))
    return F.transform(raw, lambda x: F.nullif(F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) > 1),
        F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x), F.lit("")))


def _position_column(column: str) -> str:
    return f"_pos_{column}"


def headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: its header fields, whether it names all ten columns,
    and the (1-based) position of each of the ten columns in it (0 if absent).

    Positions are found once per file here, so each data line only indexes
    into its fields.
    """
    first = _with_text(lines.where(F.col("line_no") == 1).distinct())
    h = first.select("file_name", "received_at", _fields(F.col("text")).alias("header"))
    positions = [F.coalesce(F.array_position(F.col("header"), c), F.lit(0)).cast("int")
                 .alias(_position_column(c)) for c in S.STAFF_COLUMNS]
    required = F.array(*[F.lit(c) for c in S.STAFF_COLUMNS])
    ok = F.size(F.array_intersect(F.col("header"), required)) == len(S.STAFF_COLUMNS)
    return h.select("file_name", "received_at", "header", *positions, ok.alias("header_ok"))


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per file: its latest delivery, how many there were, and that delivery's header.

    A file without a first line has a null header.  Written as a table, so
    that Spark knows its size and broadcasts it only when it is small.
    """
    times = (lines.select("file_name", "received_at").distinct().groupBy("file_name")
             .agg(F.count("received_at").alias("deliveries"), F.max("received_at").alias("received_at")))
    return materialize(times.join(headers(lines), ["file_name", "received_at"], "left")
                       .withColumn("header_ok", F.coalesce("header_ok", F.lit(False))), "export-files")


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Non-blank lines after the header of each file's latest delivery, split, with what ``files`` says of the file.

    Copies of a line are equal in every column, so a plain distinct removes them.
    """
    latest = files.select("file_name", "received_at")
    body = _with_text(lines.where(F.col("line_no") > 1).join(latest, ["file_name", "received_at"], "left_semi").distinct())
    return (body.where(F.trim(F.col("text")) != "")
            .select("file_name", F.col("line_no").cast("int").alias("line_no"), _fields(F.col("text")).alias("fields"))
            .join(files, "file_name"))


def field_of(column: str) -> Column:
    """The raw text of a header column in a data line; null when absent."""
    pos = F.col(_position_column(column))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def typed(raw: Column, data_type: str) -> Column:
    """A raw field as its type; null unless it is a plain number of the type."""
    if data_type in ("int", "bigint"):
        return F.when(raw.rlike(INT_PATTERN), raw.try_cast(data_type))
    if data_type == "double":
        return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    return raw


def _staff_columns() -> list[Column]:
    """The ten employee columns of a data line, typed."""
    return [typed(field_of(f.name), NUMERIC_TYPES.get(f.name, "string")).cast(f.dataType).alias(f.name)
            for f in S.STAFF_SCHEMA.fields]


def _complete(columns: Sequence[Column], salary: Column) -> Column:
    return reduce(and_, [c.isNotNull() for c in columns]) & ~F.isnan(salary)


def typed_records(lines: DataFrame, with_delivery: bool = False, files: DataFrame | None = None) -> DataFrame:
    """Every data line of a well-headed file, typed with the employee schema.

    Incomplete records are kept; :func:`load_records` drops them.
    ``with_delivery`` adds the delivery time (``received_at``) last;
    ``files`` is the :func:`delivered_files` table if already at hand.
    """
    data = data_lines(lines, delivered_files(lines) if files is None else files).where("header_ok")
    return data.select("file_name", "line_no", *_staff_columns(), *(["received_at"] if with_delivery else []))


def _only_complete(records: DataFrame) -> DataFrame:
    return records.where(_complete([F.col(c) for c in S.STAFF_COLUMNS], F.col(S.SALARY)))


def load_records(lines: DataFrame, with_delivery: bool = False, files: DataFrame | None = None) -> DataFrame:
    """Complete typed employee records of the latest delivery of each file."""
    return _only_complete(typed_records(lines, with_delivery, files))


def preview(lines: DataFrame, n: int = 5, files: DataFrame | None = None) -> DataFrame:
    """The first ``n`` raw data records by (file_name, line_no), unparsed.

    Only the leading files are read: the first by name, and if they hold too
    few records, eight times as many.
    """
    files = (delivered_files(lines) if files is None else files).where("header is not null")
    raw = [field_of(c).alias(c) for c in S.STAFF_COLUMNS]
    size = 1
    while True:
        leading = [r.file_name for r in files.select("file_name").orderBy("file_name").limit(size).collect()]
        named = F.col("file_name").isin(leading)
        found = materialize(data_lines(lines.where(named), files.where(named)).select("file_name", "line_no", *raw)
                            .orderBy("file_name", "line_no").limit(n), "export-preview")
        if len(leading) < size or found.count() == n:
            return found
        size *= 8


def rejected_fields(lines: DataFrame) -> DataFrame:
    """Every field that keeps its record from being loaded, as written, with the reason.

    ``missing``: the line ends before the field. ``empty``: nothing in it.
    ``not a number``: not a plain number of the column's type. ``header``: line 1
    does not name the column, so none of the file's lines load; these faults are
    listed once per file and column.
    """
    files = delivered_files(lines)
    lacking = F.array_except(F.array(*map(F.lit, S.STAFF_COLUMNS)), F.coalesce("header", F.array().cast("array<string>")))
    nothing = F.lit(None).cast("string")
    headless = files.where("not header_ok").select(
        "file_name", F.lit(1).alias("line_no"), F.explode(lacking).alias("column_name"),
        nothing.alias("raw_value"), F.lit("header").alias("reason"))

    faults = []
    for column in S.STAFF_COLUMNS:
        raw = field_of(column)
        reason = (F.when(F.col(_position_column(column)) > F.size("fields"), "missing").when(raw.isNull(), "empty")
                  .when(typed(raw, NUMERIC_TYPES.get(column, "string")).isNull(), "not a number"))
        text = F.when(reason != "missing", F.coalesce(raw, F.lit("")))
        faults.append(F.struct(F.lit(column).alias("column_name"), text.alias("raw_value"), reason.alias("reason")))
    found = data_lines(lines, files).where("header_ok").select("file_name", "line_no", F.inline(F.array(*faults)))
    return headless.unionByName(found.where("reason is not null"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: latest delivery, deliveries, data lines, loaded and dropped lines.

    The lines are parsed once, and both counts come from one aggregate.
    """
    files = delivered_files(lines)
    columns = _staff_columns()
    loads = F.col("header_ok") & _complete(columns, columns[S.STAFF_COLUMNS.index(S.SALARY)])
    counts = data_lines(lines, files).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(loads).alias("loaded_rows"))
    data, kept = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("data_lines", "loaded_rows"))
    return files.join(counts, "file_name", "left").select(
        "file_name", "received_at", "deliveries", data.alias("data_lines"), kept.alias("loaded_rows"),
        (data - kept).alias("dropped_lines"), "header_ok")


def export_day(file_name: Column) -> Column:
    """The export day a file name carries; null when it names no valid day."""
    digits = F.regexp_extract(file_name, EXPORT_DAY_PATTERN, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def export_month(file_name: Column) -> Column:
    """The first day of the month of :func:`export_day`."""
    return F.trunc(export_day(file_name), "month")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def day_summary(lines: DataFrame) -> DataFrame:
    """Per export day named in the file names: how its files arrived and loaded.

    Built on :func:`file_summary` (one row per file), so a file counts by
    its latest delivery.  ``delay_days`` of a file is the number of days
    from its export day to the UTC day its latest delivery arrived; a file
    is late when that is positive.  Files whose name carries no valid day
    form the row with a null ``export_day``.  The per-day aggregate is
    partially combined in each task, so a day with most of the files is
    never gathered whole.
    """
    files = file_summary(lines).select(
        "*", export_day(F.col("file_name")).alias("export_day"),
        F.datediff(utc_date(F.col("received_at")),
                   export_day(F.col("file_name"))).alias("delay_days"))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return files.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("files"),
        count_if(F.col("delay_days") > 0).alias("late_files"),
        count_if(F.col("deliveries") > 1).alias("redelivered_files"),
        count_if(~F.col("header_ok")).alias("bad_header_files"),
        F.sum("data_lines").cast("long").alias("data_lines"),
        F.sum("loaded_rows").cast("long").alias("loaded_rows"),
        F.sum("dropped_lines").cast("long").alias("dropped_lines"),
        F.max("delay_days").alias("max_delay_days"),
        F.max("received_at").alias("last_received_at"),
    )


# --- type inference -------------------------------------------------------

def parsed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All split data lines with their headers, written for jobs that pass over them several times, and the files."""
    files = delivered_files(lines)
    return materialize(data_lines(lines, files), "export-fields"), files


def parsed_records(parsed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The rows of :func:`load_records` from :func:`parsed_lines`, with any other columns the headers name, as text."""
    data, files = parsed
    taken, others = {c.lower() for c in ("file_name", "line_no", *S.STAFF_COLUMNS)}, []
    for row in header_columns(files).orderBy("position").collect():
        if row.column_name.lower() not in taken:
            taken.add(row.column_name.lower())
            others.append(row.column_name)
    texts = [_named_field(c).alias(c) for c in others]
    return _only_complete(data.where("header_ok").select("file_name", "line_no", *_staff_columns(), *texts))


def header_columns(files: DataFrame) -> DataFrame:
    """The columns of all headers: those of the first file by name in its order, then what later files add."""
    places = (files.select("file_name", F.posexplode("header").alias("pos", "column_name"))
              .where(F.col("column_name").isNotNull())
              .groupBy("column_name").agg(F.min(F.struct("file_name", "pos")).alias("first")))
    # One row per column name.
    return places.select(F.row_number().over(Window.orderBy("first")).alias("position"), "column_name")


def _named_field(name: str) -> Column:
    """The raw text of any header column in a data line; null when absent or empty."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def _column_values(data: DataFrame) -> DataFrame:
    """(column_name, value) for every field of every data line."""
    pairs = F.arrays_zip(F.col("header"), F.col("fields"))
    return data.select(F.explode(pairs).alias("p")).select(
        F.col("p.header").alias("column_name"), F.col("p.fields").alias("value")) \
        .where(F.col("column_name").isNotNull())


def _type_votes(values: DataFrame, nan_is_number: bool) -> DataFrame:
    """Per column: how many values fail each numeric type (one aggregate)."""
    v = F.col("value")
    present = v.isNotNull() & (v != "")
    is_int = v.rlike(INT_PATTERN)
    fits_int = is_int & v.try_cast("int").isNotNull()
    fits_long = is_int & v.try_cast("bigint").isNotNull()
    is_decimal = v.rlike(DECIMAL_PATTERN)
    if nan_is_number:
        is_decimal = is_decimal | (v == "NaN")
    return values.where(present).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_values"),
        F.count_if(~fits_int).alias("_not_int"),
        F.count_if(~fits_long).alias("_not_long"),
        F.count_if(~is_decimal).alias("_not_double"))


def _decide(has_values: Column, not_int: Column, not_long: Column, not_double: Column,
            ints: bool = True) -> Column:
    t = F.when(~has_values, "string")
    if ints:
        t = t.when(not_int == 0, "int")
    return t.when(not_long == 0, "bigint").when(not_double == 0, "double").otherwise("string")


def inferred_schema(lines: DataFrame, parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The type a header-and-inference CSV read gives each header column.

    int when every non-empty value is a decimal integer within 32 bits, else
    bigint within 64 bits, else double when every value is a decimal number
    or NaN, else string; a column without values is string.  One aggregate
    over (column, value) pairs.  ``parsed`` is the :func:`parsed_lines` result
    if already at hand.
    """
    if parsed:
        data, files = parsed
    else:
        files = delivered_files(lines)
        data = data_lines(lines, files)
    votes = _type_votes(_column_values(data), nan_is_number=True)
    out = header_columns(files).join(votes, "column_name", "left")
    has = F.coalesce(F.col("_values"), F.lit(0)) > 0
    return out.select("position", "column_name",
                      _decide(has, F.col("_not_int"), F.col("_not_long"), F.col("_not_double"))
                      .alias("data_type")).orderBy("position")


def inferred_records(lines: DataFrame, types: dict[str, str] | None = None,
                     parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Every raw data record typed by ``types`` (column -> type), which are inferred if not given.

    A value that does not parse as its column's type is null; doubles accept
    NaN, as a CSV read does.
    """
    parsed = parsed or parsed_lines(lines)
    types = schema_dict(inferred_schema(lines, parsed)) if types is None else types
    # Picked out in a step of their own, as typing looks at each field several times.
    picked = parsed[0].where("header is not null").select("file_name", "line_no", *[
        _named_field(name).alias(f"_field_{i}") for i, name in enumerate(types)])
    cols = []
    for i, (name, dtype) in enumerate(types.items()):
        raw = F.col(f"_field_{i}")
        if dtype == "double":
            val = F.when(raw == "NaN", F.lit(float("nan"))).otherwise(typed(raw, "double"))
        else:
            val = typed(raw, dtype)
        cols.append(val.cast(dtype).alias(name))
    return picked.select("file_name", "line_no", *cols)


def schema_dict(schema_rows: DataFrame) -> dict[str, str]:
    """The inferred schema as an ordered mapping (one small row per column)."""
    return {r["column_name"]: r["data_type"]
            for r in schema_rows.orderBy("position").collect()}


def drop_incomplete_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop records with a missing field or a NaN in a double column."""
    cond = F.lit(True)
    for f in records.schema.fields:
        if f.name not in columns:
            continue
        cond = cond & F.col(f.name).isNotNull()
        if isinstance(f.dataType, T.DoubleType):
            cond = cond & ~F.isnan(F.col(f.name))
    return records.where(cond)


def _complete_inferred(lines: DataFrame, parsed: tuple[DataFrame, DataFrame]) -> tuple[dict[str, str], DataFrame]:
    """The inferred types, and the complete records typed by them, which are written so that they are typed once."""
    types = schema_dict(inferred_schema(lines, parsed))
    return types, drop_incomplete_records(materialize(inferred_records(lines, types, parsed), "inferred-records"), list(types))


def numeric_coercion(lines: DataFrame, parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Which text columns of the cleaned, inferred-type export become numbers.

    After dropping incomplete records, a string column becomes bigint when
    every remaining value is an optional sign and digits within 64 bits, else
    double when every value is a plain decimal with an optional exponent,
    else it stays string.  Numeric columns keep their inferred type.
    """
    return _coercion(*_complete_inferred(lines, parsed or parsed_lines(lines)))


def _coercion(types: dict[str, str], clean: DataFrame) -> DataFrame:
    """:func:`numeric_coercion` from the result of :func:`_complete_inferred`."""
    # One row per column.
    schema_rows = clean.sparkSession.createDataFrame(
        [(i, name, dtype) for i, (name, dtype) in enumerate(types.items(), 1)],
        "position int, column_name string, data_type string")
    strings = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c, t in types.items() if t == "string"]
    pairs = F.array(*strings) if strings else F.array().cast("array<struct<column_name: string, value: string>>")
    votes = _type_votes(clean.select(F.explode(pairs).alias("p")).select("p.*"), nan_is_number=False)
    out = schema_rows.join(votes, "column_name", "left")
    has = F.coalesce(F.col("_values"), F.lit(0)) > 0
    final = F.when(F.col("data_type") != "string", F.col("data_type")).otherwise(
        _decide(has, F.col("_not_int"), F.col("_not_long"), F.col("_not_double"), ints=False))
    return out.select("position", "column_name", F.col("data_type").alias("inferred_type"),
                      final.alias("final_type")).orderBy("position")


def coerce_numeric_records(lines: DataFrame) -> DataFrame:
    """The cleaned inferred-type export with text columns converted where
    :func:`numeric_coercion` says every value parses."""
    types, clean = _complete_inferred(lines, parsed_lines(lines))
    decided = _coercion(types, clean).collect()
    return clean.select("file_name", "line_no", *[
        F.col(f"`{r['column_name']}`").cast(r["final_type"]).alias(r["column_name"]) for r in decided])
