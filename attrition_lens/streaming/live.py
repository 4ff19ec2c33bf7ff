"""Live figures and continuous export ingest with Structured Streaming.

Every job reads its input table as a file stream, keeps its running
aggregate in the state store, and writes its current result through
``foreachBatch``.  Each micro-batch rewrites the whole (small) result, so
replaying a batch after a failure writes the same table again: with the
checkpoint this gives exactly-once results, and a restarted job resumes
where it stopped without losing or recounting rows.

The jobs run with an ``availableNow`` trigger (process everything present,
then stop); :func:`start_stream` exposes the same pipelines with any trigger.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attrition_lens import schema as S
from attrition_lens.functions.expressions import is_complete
from attrition_lens.operators import classes, kpis
from attrition_lens.operators import saved_filters as SF
from attrition_lens.session import new_job_dir
from attrition_lens.sources import export_files as X
from attrition_lens.sources.tables import read_cohort_filters, table_path

BatchWriter = Callable[[DataFrame, int], None]


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A Parquet folder read as a stream of newly arriving files.

    A single-file table is streamed from its folder with a file-name filter,
    since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_stream(result: DataFrame, out_dir: str, write_batch: BatchWriter,
                 mode: str = "complete", available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start ``result`` with its checkpoint under ``out_dir``."""
    writer = (result.writeStream.outputMode(mode)
              .option("checkpointLocation", f"{out_dir}/_checkpoint")
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _overwrite(path: str, finish: Callable[[DataFrame], DataFrame] = lambda d: d) -> BatchWriter:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path)
    return write


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _staff_stream(spark: SparkSession, staff_path: str, files_per_trigger: int | None) -> DataFrame:
    raw = stream_table(spark, staff_path, S.STAFF_SCHEMA, files_per_trigger)
    return raw.where(is_complete(raw))


def _result(spark: SparkSession, path: str, empty: Callable[[], DataFrame]) -> DataFrame:
    """The result table, or ``empty()`` when no batch has been written yet."""
    return spark.read.parquet(path) if _exists(spark, path) else empty()


# --- live figures ---------------------------------------------------------

def live_kpis(spark: SparkSession, staff_path: str, out_dir: str,
              files_per_trigger: int | None = None) -> DataFrame:
    """The four headline figures over all cleaned rows that have arrived."""
    running = _staff_stream(spark, staff_path, files_per_trigger).agg(*kpis.kpi_aggregates())
    out = f"{out_dir}/result"
    _run(start_stream(running, out_dir, _overwrite(out, kpis.finish_kpis)))
    return _result(spark, out, lambda: kpis.headline_figures(
        spark.createDataFrame([], S.STAFF_SCHEMA)))


def live_class_counts(spark: SparkSession, staff_path: str, out_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned rows per exact Attrition value, kept current."""
    running = classes.class_counts(_staff_stream(spark, staff_path, files_per_trigger))
    out = f"{out_dir}/result"
    _run(start_stream(running, out_dir, _overwrite(out)))
    return _result(spark, out, lambda: spark.createDataFrame([], "Attrition string, n long"))


def live_department_crosstab(spark: SparkSession, staff_path: str, out_dir: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Department-by-class counts (No, Yes), kept current."""
    running = classes.class_crosstab(_staff_stream(spark, staff_path, files_per_trigger))
    out = f"{out_dir}/result"
    _run(start_stream(running, out_dir, _overwrite(out)))
    return _result(spark, out,
                   lambda: spark.createDataFrame([], "Department string, No long, Yes long"))


def live_cohort_kpis_by_filter(spark: SparkSession, staff_path: str, filters: DataFrame,
                               out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every saved filter's figures, kept current as records arrive.

    Arriving rows are matched to the saved filters and added up at once, so
    the stream's state is one row per filter.
    """
    from attrition_lens.plans.saved_filter_reports import finish_kpis_by_filter

    rows = _staff_stream(spark, staff_path, files_per_trigger).select(*S.CHART_COLUMNS)
    sums = SF.match_filters(rows, filters).groupBy(SF.FILTER_ID).agg(*kpis.kpi_aggregates())
    out, totals = f"{out_dir}/result", f"{out_dir}/totals"

    def finish(batch: DataFrame) -> DataFrame:
        return finish_kpis_by_filter(batch, filters)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A join may stop before the end of a partition, whose state Spark would then not keep.
        _overwrite(totals)(batch, batch_id)
        _overwrite(out, finish)(batch.sparkSession.read.schema(batch.schema).parquet(totals), batch_id)

    _run(start_stream(sums, out_dir, write))
    return _result(spark, out, lambda: finish(spark.createDataFrame(
        [], f"{SF.FILTER_ID} long, _n long, _left long, _salary_sum double")))


# --- continuous export ingest --------------------------------------------

EXPORT_DAY = "export_day"
RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    *S.STAFF_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])
FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("header_ok", T.BooleanType())])


def _with_export_day(df: DataFrame) -> DataFrame:
    """Add the day in the file's name as text; ``undated`` when it names none."""
    return df.withColumn(EXPORT_DAY, F.coalesce(X.export_day(F.col("file_name")).cast("string"), F.lit("undated")))


def _overwrite_partitions(df: DataFrame, path: str, *keys: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def ingest_exports(spark: SparkSession, lines_path: str, out_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Load export lines continuously into the typed records table.

    Each micro-batch adds its lines to a landing table partitioned by the
    export day in the file names and by batch (rewriting the same partitions on
    replay).  It then reads the export days it touched, and no others, and
    rebuilds them: the latest delivery wins whatever the arrival order, each
    line counts once, and the header is checked.  This gives two tables:
    ``records`` (complete typed records with their delivery time) and ``files``
    (each file's latest delivery and header check).  The result serves the
    records of each file's latest delivery when its header passed, so a
    redelivery that fails the check, or whose lines are all incomplete, hides
    the older records instead of leaving them in place.
    """
    landing, records, files = f"{out_dir}/landing", f"{out_dir}/records", f"{out_dir}/files"
    lines = stream_table(spark, lines_path, S.EXPORT_LINE_SCHEMA, files_per_trigger)
    landed_schema = T.StructType([*S.EXPORT_LINE_SCHEMA.fields, T.StructField(EXPORT_DAY, T.StringType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = _with_export_day(batch)
        _overwrite_partitions(dated.withColumn("batch_id", F.lit(batch_id)), landing, EXPORT_DAY, "batch_id")
        # One value per calendar day in the batch.
        days = [r[0] for r in dated.select(EXPORT_DAY).distinct().collect()]
        landed = (spark.read.schema(landed_schema).parquet(landing)
                  .where(F.col(EXPORT_DAY).isin(days)).select(*S.EXPORT_LINE_SCHEMA.fieldNames()))
        delivered = X.delivered_files(landed)
        _overwrite_partitions(_with_export_day(delivered.select(*FILE_SCHEMA.fieldNames())), files, EXPORT_DAY)
        _overwrite_partitions(_with_export_day(X.load_records(landed, with_delivery=True, files=delivered)), records, EXPORT_DAY)

    _run(start_stream(lines, out_dir, write, mode="append"))
    columns = ["file_name", "line_no", *S.STAFF_COLUMNS]
    if not _exists(spark, records):
        return spark.createDataFrame([], RECORD_SCHEMA).select(*columns)
    current = spark.read.schema(FILE_SCHEMA).parquet(files).where("header_ok")
    stored = spark.read.schema(RECORD_SCHEMA).parquet(records)
    return stored.join(current, ["file_name", "received_at"], "left_semi").select(*columns)


# --- jobs over the tables under a base folder -----------------------------
#
# Given the ``out_dir`` of an earlier run, a job goes on where that run stopped.

def live_kpis_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return live_kpis(spark, table_path(base_dir, "staff"), out_dir or new_job_dir(spark, "live_kpis"))


def live_class_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return live_class_counts(spark, table_path(base_dir, "staff"),
                             out_dir or new_job_dir(spark, "live_class_counts"))


def live_department_crosstab_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return live_department_crosstab(spark, table_path(base_dir, "staff"),
                                    out_dir or new_job_dir(spark, "live_department_crosstab"))


def live_cohort_kpis_by_filter_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return live_cohort_kpis_by_filter(spark, table_path(base_dir, "staff"),
                                      read_cohort_filters(spark, base_dir),
                                      out_dir or new_job_dir(spark, "live_cohort_kpis_by_filter"))


def export_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_exports(spark, table_path(base_dir, "staff_export_lines"),
                          out_dir or new_job_dir(spark, "export_stream_ingest"))
