"""Incremental report maintenance with Structured Streaming.

``keep_arrivals`` copies landed files into a table of raw rows, batch by batch.
The report jobs read such a folder with a declared schema. A keyed state, which
Spark splits by key and saves with each batch, tells them what is new:

- of each booking, its newest version and every day that a version was dated;
- of survey answers, which ids have been counted.

Each micro-batch appends its rows to a log by report day, recomputes the report
for these days only, with the same plan as the batch report, and overwrites only
their partitions. Neither the state of other keys nor the log of other days is read.

Progress lives in the streaming checkpoint, so a stopped job resumes at the
first unfinished batch. A replayed batch starts from the state before it and
overwrites its own part of the log, so it leaves the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.plans import hotel_reports as hr
from marketlens.sources.sinks import append_history
from marketlens.tables import SCHEMAS

SALES_KEYS = ["booking_date", "brand", "price_bucket", "segment", "cluster"]
NPS_KEYS = ["response_date", "brand", "price_bucket", "segment", "flag_le_1000", "flag_gs",
            "flag_alt_accommodation"]
# Every stored day has one empty row with this mark, so that a day which lost
# all its rows (a booking re-sent under another date) is overwritten too.
EMPTY = "_empty"


def _arriving(spark: SparkSession, table: str, folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def keep_arrivals(spark: SparkSession, table: str, landing: str, kept: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Copy the rows of files landing in ``landing`` to ``kept``, each once.

    ``kept`` lists the files of each batch, and the report jobs can stream from it.
    """
    rows = _arriving(spark, table, landing, files_per_batch)
    return _start(rows.writeStream.format("parquet").option("path", kept), checkpoint, available_now)


def _log_days(rows: DataFrame, batch_id: int, log: str) -> tuple[list[dt.date], DataFrame | None]:
    """Append a batch to the log by ``day``. Returns its days, and all rows that the log holds for them."""
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    append_history(rows.repartition("day"), log, ["day", "batch_id"])
    days = sorted(r.day for r in rows.select("day").distinct().collect())  # at most one for each calendar day
    rows.unpersist()
    if not days:
        return days, None
    logged = rows.sparkSession.read.option("basePath", log).schema(rows.schema).parquet(*[f"{log}/day={day}" for day in days])
    return days, logged.drop("day", "batch_id")


def _replace_days(report: DataFrame, key: str, days: Sequence[dt.date], path: str) -> None:
    """Overwrite the stored report's ``days``."""
    marks = report.sparkSession.createDataFrame([(day, True) for day in days], f"{key} date, {EMPTY} boolean")
    rows = report.where(F.col(key).isin(days)).withColumn(EMPTY, F.lit(False)).unionByName(marks, allowMissingColumns=True)
    append_history(rows.repartition(key), path, [key])


def _stored_report(spark: SparkSession, store: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(f"{store}/report").where(~F.col(EMPTY)).select(*columns)


# ---------------------------------------------------------------- daily sales

def newest_versions(bookings: DataFrame) -> DataFrame:
    """Each booking's newest version, once for every ``day`` that any of its versions was dated.

    On days that the booking has left, the row says that it now counts elsewhere.
    """
    rest = [c for c in bookings.columns if c not in ("booking_id", "ingested_at")]
    found = bookings.groupBy("booking_id").agg(F.max(F.struct("ingested_at", *rest)).alias("row"),
                                               F.collect_set("booking_date").alias("days"))
    return found.select("booking_id", "row.*", F.explode("days").alias("day"))


def sales_batch_step(hotels: DataFrame, store: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` step that folds newest versions of bookings into the daily sales table."""

    def step(batch: DataFrame, batch_id: int) -> None:
        days, bookings = _log_days(batch, batch_id, f"{store}/bookings")
        if days:
            _replace_days(hr.daily_sales(bookings, hotels), "booking_date", days, f"{store}/report")

    return step


def stored_daily_sales(spark: SparkSession, store: str) -> DataFrame:
    """The maintained daily sales table."""
    return _stored_report(spark, store, [*SALES_KEYS, *hr.SALES_MEASURES])


def start_daily_sales(spark: SparkSession, arrivals: str, hotels: DataFrame, store: str,
                      checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stream booking files from ``arrivals`` into the daily sales table under ``store``.

    ``checkpoint`` holds the stream's progress and state; restarting with the same
    folder resumes where the last run stopped.
    """
    rows = newest_versions(_arriving(spark, "hotel_bookings", arrivals, files_per_batch))
    return _start(rows.writeStream.outputMode("update").foreachBatch(sales_batch_step(hotels, store)), checkpoint, available_now)


# ---------------------------------------------------------------- guest NPS

def nps_batch_step(hotels: DataFrame, store: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` step that folds new survey answers into the NPS table.

    Answers land on their ``responded_at`` day whenever they arrive.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        days, answers = _log_days(batch.withColumn("day", F.to_date("responded_at")), batch_id, f"{store}/answers")
        if days:
            _replace_days(hr.nps_counts(answers, hotels), "response_date", days, f"{store}/report")

    return step


def stored_nps_counts(spark: SparkSession, store: str) -> DataFrame:
    """The maintained NPS counts table."""
    return _stored_report(spark, store, [*NPS_KEYS, "promoters", "passives", "detractors", "responses"])


def start_nps_counts(spark: SparkSession, arrivals: str, hotels: DataFrame, store: str,
                     checkpoint: str, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Stream survey files from ``arrivals`` into the NPS counts table under ``store``; each answer counts once."""
    rows = _arriving(spark, "guest_surveys", arrivals, files_per_batch).dropDuplicates(["response_id"])
    return _start(rows.writeStream.foreachBatch(nps_batch_step(hotels, store)), checkpoint, available_now)
