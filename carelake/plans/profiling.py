"""Profiles of raw and silver tables: repeated keys, rejected rows, freshness, columns.

These jobs explain what cleaning did and how timely the landed data is.  Each
raw row's fate is derived with grouped aggregates over (key, version), never
by ranking the rows of one key in one task, so a key that arrives millions of
times costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.functions.time import MICROS_PER_HOUR, micros_between
from carelake.operators.relational import ordering_struct
from carelake.operators.selection import lower_median
from carelake.plans.entities import ENCOUNTERS, ENTITIES, OBSERVATIONS, PATIENTS, Entity
from carelake.plans.silver import cleaned_columns, publish_silver, read_silver, with_silver
from carelake.session import scratch_path

RAW_TABLE_OF = {"patients": tables.RAW_PATIENTS, "encounters": tables.RAW_ENCOUNTERS,
                "observations": tables.RAW_OBSERVATIONS}


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, root, t) for name, t in RAW_TABLE_OF.items()}


# ---------------------------------------------------------------- repeated keys

def duplicate_key_conflicts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Keys held by more than one raw row, with their number of distinct cleaned versions."""
    cleaned = cleaned_columns(raw, entity).filter(F.col(entity.key).isNotNull())
    version = F.struct(*[F.col(c) for c in entity.source_columns])
    agg = cleaned.groupBy(entity.key).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(version).alias("version_count"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return agg.filter(F.col("row_count") > 1).select(
        F.lit(entity.name).alias("table_name"), F.col(entity.key).alias("key_value"), "row_count",
        "version_count", "first_landed_at", "last_landed_at")


# ---------------------------------------------------------------- rejected rows

def raw_row_fates(raw: DataFrame, entity: Entity) -> DataFrame:
    """Every raw row that silver cleaning does not keep, with its reason.

    A row whose key no other row has can only lack a required column, so just
    the rows of repeated keys are compared.  These are collapsed to (raw
    version, multiplicity).  One aggregate per key then finds the survivor: the
    least (cleaned values in silver order, raw version), i.e. the first cleaned
    version and, among the raw versions that clean to it, the least one, which
    keeps one copy.  Every other copy of the key is a duplicate; a survivor
    without a required column is rejected as ``null_patient``.  Rejected copies
    are expanded back to rows.
    """
    raw_cols = list(raw.columns)

    def cleaned(c: str) -> Column:
        return entity.clean(c) if c in raw_cols else F.lit(None)

    def rejected(df: DataFrame, reason: str) -> DataFrame:
        return df.select(F.lit(reason).alias("reason"), *raw_cols)

    required_missing = reduce(lambda a, b: a | b, [cleaned(c).isNull() for c in entity.required if c != entity.key] or [F.lit(False)])
    keys = raw.select(cleaned(entity.key).alias("_key")).filter(F.col("_key").isNotNull()) \
        .groupBy("_key").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    null_key = rejected(raw.filter(cleaned(entity.key).isNull()), "null_key")
    keyed = raw.withColumn("_key", cleaned(entity.key)).filter(F.col("_key").isNotNull())
    nulls = rejected(keyed.filter(required_missing).join(keys, "_key", "left_anti"), "null_patient")

    counted = keyed.join(keys, "_key", "left_semi").groupBy("_key", *raw_cols).agg(F.count(F.lit(1)).alias("_copies"))
    versions = counted.select("_key", "_copies", F.struct(*raw_cols).alias("_raw"), required_missing.alias("_missing"),
                              *[cleaned(c).alias(c) for c in entity.survivor_order])
    best = versions.groupBy("_key").agg(
        F.min(F.struct(ordering_struct(entity.survivor_order).alias("o"), F.col("_raw").alias("r")))["r"].alias("_best"))
    tagged = versions.select("_key", "_copies", "_raw", "_missing").join(best, "_key") \
        .withColumn("_kept", F.col("_raw").eqNullSafe(F.col("_best")))
    reasons = F.concat(F.array_repeat(F.lit("duplicate"), (F.col("_copies") - F.col("_kept").cast("int")).cast("int")),
                       F.when(F.col("_kept") & F.col("_missing"), F.array(F.lit("null_patient"))).otherwise(F.array().cast("array<string>")))
    repeated = tagged.select(F.explode(reasons).alias("reason"), "_raw").select("reason", "_raw.*")
    return null_key.unionByName(nulls).unionByName(repeated).select(F.lit(entity.name).alias("table_name"), "reason", *raw_cols)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def write_quarantine(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Write rejected raw rows per table (``<target>/<table>``) and return the reason counts."""
    counts = []
    for name, df in raw.items():
        path = f"{target}/{name}"
        raw_row_fates(df, ENTITIES[name]).write.mode("overwrite").parquet(path)
        counts.append(quarantine_counts(spark.read.parquet(path)))
    return reduce(lambda a, b: a.unionByName(b), counts)


# ---------------------------------------------------------------- freshness

EVENT_TIME = {"patients": None, "encounters": "admit_time", "observations": "effective_time"}


def table_freshness(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and landing day: rows, rows with event time, median and max lag in hours."""
    frames = []
    for name, df in raw.items():
        event = EVENT_TIME[name]
        entity = ENTITIES[name]
        if event is None:
            lag = F.lit(None).cast("long")
        else:
            lag = micros_between(entity.clean(event), F.col("landed_at").cast("timestamp_ntz"))
        frames.append(df.select(F.lit(name).alias("table_name"),
                                F.to_date("landed_at").alias("landed_day"), lag.alias("lag")))
    lags = reduce(lambda a, b: a.unionByName(b), frames)
    keys = ["table_name", "landed_day"]
    stats = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                    F.count("lag").alias("rows_with_event_time"),
                                    F.max("lag").alias("_max"))
    median = lower_median(lags, keys, "lag")
    out = stats.join(median, keys, "left")
    return out.select(*keys, "rows", "rows_with_event_time",
                      (F.col("lag") / F.lit(float(MICROS_PER_HOUR))).alias("median_lag_hours"),
                      (F.col("_max") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"))


# ---------------------------------------------------------------- column profile

def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct values, least and greatest as text.

    Each column is first reduced to its values with their counts, by an aggregate of its own. ``df`` is read once per column,
    so it should be a written table.
    """
    def profile(c: str) -> DataFrame:
        values = df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        rows = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
        return values.agg(rows(F.col("n")).alias("row_count"), rows(F.when(F.col("v").isNull(), F.col("n"))).alias("null_count"),
                          F.count("v").alias("distinct_count"), F.min("v").cast("string").alias("min_text"), F.max("v").cast("string").alias("max_text")) \
            .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "*")

    return reduce(lambda a, b: a.unionByName(b), map(profile, df.columns))


# ---------------------------------------------------------------- jobs over a lake root

def build_duplicate_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    parts = [duplicate_key_conflicts(df, ENTITIES[name]) for name, df in raw.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def build_quarantine_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table of rejected raw rows and return rows per table and reason."""
    target = target or scratch_path(spark, "quarantine")
    return write_quarantine(spark, _raw(spark, root), target)


def build_table_freshness(spark: SparkSession, root: str) -> DataFrame:
    return table_freshness(_raw(spark, root))


def build_silver_column_profile(spark: SparkSession, root: str) -> DataFrame:
    names = ["silver_patients", "silver_encounters", "silver_observations"]
    parts = [column_profile(publish_silver(spark, df, scratch_path(spark, name)), name) for name, df in zip(names, read_silver(spark, root))]
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _dup_sql(entity: Entity) -> str:
    name = f"silver_{entity.name}_cleaned"
    cols = ", ".join(entity.source_columns)
    return (f"SELECT '{entity.name}' AS table_name, {entity.key} AS key_value, count(*) AS row_count, "
            f"count(DISTINCT ({cols})) AS version_count, min(landed_at) AS first_landed_at, "
            f"max(landed_at) AS last_landed_at FROM {name} WHERE {entity.key} IS NOT NULL "
            f"GROUP BY {entity.key} HAVING count(*) > 1")


DUPLICATE_KEY_CONFLICTS_SQL = with_silver(
    ["patients", "encounters", "observations"],
    "\nUNION ALL\n".join(_dup_sql(e) for e in (PATIENTS, ENCOUNTERS, OBSERVATIONS)))


def _fate_sql(entity: Entity) -> str:
    name = f"silver_{entity.name}"
    missing = " OR ".join(f"s.{c} IS NULL" for c in entity.required if c != entity.key) or "false"
    order = ", ".join(f"{c} ASC NULLS LAST" for c in entity.survivor_order)
    return f"""
SELECT '{entity.name}' AS table_name, 'null_key' AS reason, count(*) AS rows
FROM {name}_cleaned WHERE {entity.key} IS NULL HAVING count(*) > 0
UNION ALL
SELECT '{entity.name}', 'duplicate', sum(n - 1) FROM (
  SELECT {entity.key}, count(*) AS n FROM {name}_cleaned WHERE {entity.key} IS NOT NULL GROUP BY 1)
HAVING sum(n - 1) > 0
UNION ALL
SELECT '{entity.name}', 'null_patient', count(*) FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {entity.key} ORDER BY {order}) AS rn
                 FROM {name}_cleaned WHERE {entity.key} IS NOT NULL) s
  WHERE rn = 1 AND ({missing}))
HAVING count(*) > 0"""


QUARANTINE_REJECTS_SQL = with_silver(
    ["patients", "encounters", "observations"],
    "\nUNION ALL\n".join(_fate_sql(e) for e in (PATIENTS, ENCOUNTERS, OBSERVATIONS)))

TABLE_FRESHNESS_SQL = with_silver(["patients", "encounters", "observations"], """,
lags AS (
  SELECT 'patients' AS table_name, CAST(landed_at AS DATE) AS landed_day, CAST(NULL AS BIGINT) AS lag
  FROM silver_patients_cleaned
  UNION ALL SELECT 'encounters', CAST(landed_at AS DATE), date_diff('microsecond', admit_time, landed_at)
  FROM silver_encounters_cleaned
  UNION ALL SELECT 'observations', CAST(landed_at AS DATE), date_diff('microsecond', effective_time, landed_at)
  FROM silver_observations_cleaned)
SELECT table_name, landed_day, count(*) AS rows, count(lag) AS rows_with_event_time,
       quantile_disc(lag, 0.5) / 3600000000.0 AS median_lag_hours, max(lag) / 3600000000.0 AS max_lag_hours
FROM lags GROUP BY 1, 2
""")
