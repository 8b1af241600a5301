"""Streaming jobs over landed records: silver readings, alerts, admissions, readings by unit, file ingestion.

Rows are taken in arrival order, the order of ``landed_at``. What a job must remember lies in Spark's own state store,
so a micro-batch never reads earlier output again:

* an aggregate keeps the first arrival of every id and passes it on once;
* heart-rate readings are counted per patient and hour, until no on-time reading can still land;
* readings and stays wait for each other in a join of two streams with a time bound.

In a job with several such steps each reads the tables that earlier steps append to; steps that do not need each other
run side by side. Every step has its own checkpoint, and a restarted run goes on where the last one stopped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelake import tables
from carelake.functions.time import MICROS_PER_HOUR, epoch_micros, hour_start, ntz_lit
from carelake.operators.relational import ordering_struct, require_not_null
from carelake.plans import ingest
from carelake.plans.entities import ENCOUNTERS, OBSERVATIONS, Entity
from carelake.plans.silver import cleaned_columns
from carelake.session import scratch_path
from carelake.streaming.sinks import BatchTable, file_stream, run_until_caught_up, start_catching_up, wait_until_caught_up


def silver_schema(entity: Entity, columns: tuple[str, ...] | None = None) -> T.StructType:
    """The schema of the silver table, or of some of its columns."""
    return T.StructType([T.StructField(c, T.DataType.fromDDL(entity.silver_type(c))) for c in columns or entity.silver_columns])


@dataclass(frozen=True)
class StreamState:
    """Folder holding a streaming job's checkpoints and output tables."""
    root: str

    def table(self, name: str, schema: T.StructType) -> BatchTable:
        return BatchTable(f"{self.root.rstrip('/')}/{name}", schema)

    def checkpoint(self, step: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{step}"


# ---------------------------------------------------------------- first arrivals

def newly_seen(stream: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of every key, in the micro-batch that brings it; of rows in one batch the first in ``order``.

    The aggregate also keeps the times of the first and the last batch with the key. They are equal only in the batch
    that first has it, and a batch that is run again after a stop keeps its time.
    """
    others = [c for c in stream.columns if c not in keys]
    seen = stream.withColumn("batch_time", F.current_timestamp()).groupBy(*keys) \
        .agg(F.min(ordering_struct([*order, "batch_time"], others)).alias("row"), F.min("batch_time").alias("first"), F.max("batch_time").alias("last"))
    return seen.filter("first = last").select(*keys, *[F.col(f"row.{c}").alias(c) for c in others])


def start_first_arrivals(spark: SparkSession, source: str, entity: Entity, sink: BatchTable, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start to append the first usable arrival of every id to ``sink``, cleaned like the silver table."""
    rows = require_not_null(cleaned_columns(file_stream(spark, source, max_files_per_trigger), entity), entity.required)
    order = ["landed_at", *[c for c in entity.survivor_order if c != "landed_at"]]
    return start_catching_up(newly_seen(rows, [entity.key], order), sink.write, checkpoint, "update")


def keep_first_arrivals(spark: SparkSession, source: str, entity: Entity, sink: BatchTable, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append the first usable arrival of every id that landed so far to ``sink``."""
    wait_until_caught_up(start_first_arrivals(spark, source, entity, sink, checkpoint, max_files_per_trigger))


END_BATCH, END_TIME = 2 ** 31, dt.datetime(2200, 1, 1)  # pandas ends in 2262


def end_stream(spark: SparkSession, sink: BatchTable, key: str) -> None:
    """Mark the end of an arrivals table with a row that has nothing but an empty key and a late ``landed_at``. It closes all that is still open."""
    filled = {key: F.lit(""), "landed_at": ntz_lit(END_TIME)}
    if not sink.has_batch(spark, END_BATCH):
        sink.write(spark.range(1).select(*[filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in sink.schema]), END_BATCH)


def arrival_stream(spark: SparkSession, sink: BatchTable, time: str, disorder: str) -> DataFrame:
    """An arrivals table as a stream whose clock is ``landed_at``, as instant ``time``; rows may be out of order by ``disorder``."""
    rows = file_stream(spark, sink.path).drop("batch_id")
    return rows.withColumn(time, F.timestamp_micros(epoch_micros("landed_at"))).withWatermark(time, disorder)


# ---------------------------------------------------------------- silver readings

def stream_silver_observations(spark: SparkSession, source: str, state: StreamState,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean landed readings into silver as files arrive; later arrivals of a kept id are ignored."""
    sink = state.table("silver_observations", silver_schema(OBSERVATIONS))
    keep_first_arrivals(spark, source, OBSERVATIONS, sink, state.checkpoint("silver_observations"), max_files_per_trigger)
    return sink.read(spark).drop("batch_id")


# ---------------------------------------------------------------- heart-rate alerts

LATENESS_HOURS = 48
ALERT_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("abnormal_readings", T.LongType()), T.StructField("max_value", T.DoubleType())])


def on_time(start: Column, lateness_hours: int) -> Column:
    """Whether a row landed at most ``lateness_hours`` after the clock hour that begins at ``start``."""
    return F.col("landed_at") <= F.timestamp_add("HOUR", F.lit(1 + lateness_hours), start)


def fast_heart_rate(lateness_hours: int) -> Column:
    """Readings above 120 bpm with a time, that landed within the allowance."""
    return (F.col("observation_code") == "heart_rate") & (F.col("observation_value") > 120) & F.col("effective_time").isNotNull() \
        & on_time(hour_start("effective_time"), lateness_hours)


def stream_abnormal_heart_rate_alerts(spark: SparkSession, source: str, state: StreamState, threshold: int = 3,
                                      lateness_hours: int = LATENESS_HOURS, disorder: str = "1 hour", end_of_input: bool = False,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for ``threshold`` or more fast heart rates of a patient within one clock hour, each reading counted once.

    An alert is written once, when its hour can get no more on-time readings. ``end_of_input`` says that nothing will land
    any more: it closes all hours, and readings that land later are ignored. Returns all alerts so far.
    """
    arrivals, alerts = state.table("arrivals", silver_schema(OBSERVATIONS)), state.table("alerts", ALERT_SCHEMA)
    keep_first_arrivals(spark, source, OBSERVATIONS, arrivals, state.checkpoint("arrivals"), max_files_per_trigger)
    if end_of_input:
        end_stream(spark, arrivals, "observation_id")

    # The table is read as two streams: one brings the readings with the time at which their hour closes, the other only the
    # clock of landed_at. Spark goes by the slower of the two, so a reading with a time in the future closes no hour.
    open_hours = 1 + lateness_hours
    closing = F.timestamp_add("HOUR", F.lit(open_hours), hour_start("effective_time"))
    rows = file_stream(spark, arrivals.path)
    readings = rows.withColumn("closed", F.timestamp_micros(epoch_micros(F.coalesce(closing, "landed_at")) + 1000)).withWatermark("closed", "0 seconds") \
        .filter(F.col("patient_id").isNull() | fast_heart_rate(lateness_hours)).select("patient_id", "closed", "observation_value")
    clock = rows.select(F.lit(None).cast("string").alias("patient_id"), F.timestamp_micros(epoch_micros(hour_start("landed_at"))).alias("closed"),
                        F.lit(None).cast("double").alias("observation_value")).withWatermark("closed", disorder)
    found = readings.union(clock).groupBy("patient_id", "closed") \
        .agg(F.count("patient_id").alias("abnormal_readings"), F.max("observation_value").alias("max_value")).filter(F.col("abnormal_readings") >= threshold)
    opened = F.unix_micros("closed") - 1000 - open_hours * MICROS_PER_HOUR
    start = F.timestamp_add("MICROSECOND", opened, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    run_until_caught_up(found.withColumn("window_start", start), alerts.write, state.checkpoint("alerts"))
    return alerts.read(spark).drop("batch_id")


# ---------------------------------------------------------------- readings by unit

READING_COLUMNS = ("observation_id", "encounter_id", "observation_code", "observation_value", "effective_time", "landed_at")
STAY_COLUMNS = ("encounter_id", "hospital_unit", "landed_at")
UNIT_READING_SCHEMA = T.StructType([
    T.StructField("observation_id", T.StringType()), T.StructField("encounter_id", T.StringType()), T.StructField("hospital_unit", T.StringType()),
    T.StructField("observation_code", T.StringType()), T.StructField("observation_value", T.DoubleType()),
    T.StructField("effective_time", T.TimestampNTZType()), T.StructField("matched_at", T.TimestampNTZType())])


def stream_readings_by_unit(spark: SparkSession, observations: str, encounters: str, state: StreamState, within_days: int = 7, disorder: str = "1 day",
                            end_of_input: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings with the hospital unit of their stay, whichever of the two lands first.

    The first arrivals of both are found side by side and joined as streams; they match if they landed at most ``within_days`` apart. A reading
    waits that long for its stay and then goes to the side output, see ``readings_without_stay``. ``end_of_input`` says that
    nothing will land any more, and sends all waiting readings there. Returns all matched readings so far.
    """
    readings = state.table("readings", silver_schema(OBSERVATIONS, READING_COLUMNS))
    stays = state.table("stays", silver_schema(ENCOUNTERS, STAY_COLUMNS))
    matched, alone = state.table("matched", UNIT_READING_SCHEMA), state.table("without_stay", UNIT_READING_SCHEMA)
    wait_until_caught_up(
        start_first_arrivals(spark, observations, OBSERVATIONS, readings, state.checkpoint("readings"), max_files_per_trigger),
        start_first_arrivals(spark, encounters, ENCOUNTERS, stays, state.checkpoint("stays"), max_files_per_trigger))
    if end_of_input:
        end_stream(spark, readings, "observation_id")
        end_stream(spark, stays, "encounter_id")

    left = arrival_stream(spark, readings, "read_at", disorder).select(
        *READING_COLUMNS, "read_at")
    right = arrival_stream(spark, stays, "stay_at", disorder).select(
        F.col("encounter_id").alias("stay_id"), "hospital_unit", F.col("landed_at").alias("stay_landed_at"), "stay_at")
    near = F.expr(f"encounter_id = stay_id AND read_at BETWEEN stay_at - INTERVAL {within_days} DAYS AND stay_at + INTERVAL {within_days} DAYS")
    joined = left.join(right, near, "leftOuter").withColumn("matched_at", F.when(F.col("stay_id").isNotNull(), F.greatest("landed_at", "stay_landed_at")))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        matched.write(rows.filter("stay_id IS NOT NULL"), batch_id)
        alone.write(rows.filter("stay_id IS NULL"), batch_id)
        rows.unpersist()

    run_until_caught_up(joined, write, state.checkpoint("matched"))
    return matched.read(spark).drop("batch_id")


def readings_without_stay(spark: SparkSession, state: StreamState) -> DataFrame:
    """Readings that found no stay in time."""
    return state.table("without_stay", UNIT_READING_SCHEMA).read(spark).drop("batch_id", "hospital_unit", "matched_at")


# ---------------------------------------------------------------- hourly admissions

ADMISSION_SCHEMA = T.StructType([
    T.StructField("provider_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("encounter_id", T.StringType())])
LATE_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.StringType()), T.StructField("provider_id", T.StringType()),
    T.StructField("admit_time", T.TimestampNTZType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("window_start", T.TimestampNTZType())])


def stream_provider_hourly_admissions(spark: SparkSession, source: str, state: StreamState, lateness_hours: int = 24,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct on-time admissions per provider and clock hour of admission; late rows go aside."""
    admissions, late = state.table("admissions", ADMISSION_SCHEMA), state.table("late_rows", LATE_SCHEMA)
    rows = require_not_null(cleaned_columns(file_stream(spark, source, max_files_per_trigger), ENCOUNTERS), ["encounter_id", "provider_id", "admit_time"])
    hours = rows.withColumn("window_start", hour_start("admit_time"))
    in_time = on_time(F.col("window_start"), lateness_hours)
    keys = ADMISSION_SCHEMA.fieldNames()
    run_until_caught_up(newly_seen(hours.filter(in_time).select(*keys), keys, []), admissions.write, state.checkpoint("admissions"), "update")
    run_until_caught_up(hours.filter(~in_time), late.write, state.checkpoint("late_rows"))
    return admissions.read(spark).groupBy("provider_id", "window_start").agg(
        F.count(F.lit(1)).alias("admissions")).select(
        "provider_id", "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "admissions")


def late_admission_rows(spark: SparkSession, state: StreamState) -> DataFrame:
    return state.table("late_rows", LATE_SCHEMA).read(spark).drop("batch_id")


# ---------------------------------------------------------------- landing ingestion

LANDING_LOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("file_format", T.StringType()), T.StructField("row_count", T.LongType())])


def stream_landing_ingest(spark: SparkSession, source: str, state: StreamState, bronze_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy every landed batch file to bronze and log it, once across restarts."""
    log = state.table("ingestion_log", LANDING_LOG_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = ingest.landing_batch(batch)
        done = log.read(spark, before=batch_id).select("path")
        todo = files.join(done, "path", "left_anti")
        ingest.copy_to_bronze(todo, bronze_root).write.format("noop").mode("overwrite").save()
        log.write(todo.select("path", "file_name", "file_format", "row_count"), batch_id)

    run_until_caught_up(file_stream(spark, source, max_files_per_trigger), handle, state.checkpoint("files"))
    return log.read(spark).drop("batch_id")


# ---------------------------------------------------------------- jobs over a lake root

def build_stream_silver_observations(spark: SparkSession, root: str) -> DataFrame:
    state = StreamState(scratch_path(spark, "stream_silver_observations"))
    return stream_silver_observations(spark, tables.table_path(root, tables.RAW_OBSERVATIONS), state)


def build_stream_abnormal_heart_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    state = StreamState(scratch_path(spark, "stream_heart_rate_alerts"))
    return stream_abnormal_heart_rate_alerts(spark, tables.table_path(root, tables.RAW_OBSERVATIONS), state, end_of_input=True)


def build_stream_readings_by_unit(spark: SparkSession, root: str) -> DataFrame:
    state = StreamState(scratch_path(spark, "stream_readings_by_unit"))
    return stream_readings_by_unit(spark, tables.table_path(root, tables.RAW_OBSERVATIONS), tables.table_path(root, tables.RAW_ENCOUNTERS), state, end_of_input=True)


def build_stream_provider_hourly_admissions(spark: SparkSession, root: str) -> DataFrame:
    state = StreamState(scratch_path(spark, "stream_hourly_admissions"))
    return stream_provider_hourly_admissions(spark, tables.table_path(root, tables.RAW_ENCOUNTERS), state)


def build_stream_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    state = StreamState(scratch_path(spark, "stream_landing_ingest"))
    return stream_landing_ingest(spark, tables.table_path(root, tables.LANDED_FILES), state,
                                 scratch_path(spark, "bronze"))

