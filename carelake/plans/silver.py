"""Bronze to silver: clean landed records into typed, one-row-per-key tables.

Cleaning order matters and follows the landed data's rules:

1. every text column loses leading and trailing spaces (U+0020 only), so
   ``" P1 "`` and ``"P1"`` are one key and an all-space value becomes ``''``;
2. typed columns are parsed from the trimmed text, malformed values become NULL;
3. one row survives per key: the first in ascending order of the other cleaned
   columns, NULLs last, so exact repeats collapse and a copy that names a
   patient wins over one that does not;
4. only then are rows with a NULL key or NULL required column dropped.

The survivor is picked by an aggregate, which Spark combines map-side, so a
key repeated millions of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.operators.relational import first_per_key, require_not_null
from carelake.plans.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS, Entity
from carelake.session import scratch_path
from carelake.sources.files import replace_parquet


def cleaned_columns(raw: DataFrame, entity: Entity) -> DataFrame:
    """Trim and type every silver column of raw rows, without deduplicating."""
    present = set(raw.columns)
    cols = []
    for c in entity.silver_columns:
        if c in present:
            cols.append(entity.clean(c).alias(c))
        else:
            cols.append(F.lit(None).cast(entity.silver_type(c)).alias(c))
    return raw.select(*cols)


def dedupe_cleaned(cleaned: DataFrame, entity: Entity) -> DataFrame:
    """One surviving row per non-NULL key, before the required-column filter."""
    keyed = cleaned.filter(F.col(entity.key).isNotNull())
    return first_per_key(keyed, [entity.key], entity.survivor_order)


def clean_entity(raw: DataFrame, entity: Entity) -> DataFrame:
    """The silver table of one entity from its raw rows."""
    survivors = dedupe_cleaned(cleaned_columns(raw, entity), entity)
    return require_not_null(survivors, entity.required)


def silver_patients(raw_patients: DataFrame) -> DataFrame:
    return clean_entity(raw_patients, PATIENTS)


def silver_encounters(raw_encounters: DataFrame) -> DataFrame:
    return clean_entity(raw_encounters, ENCOUNTERS)


def silver_observations(raw_observations: DataFrame) -> DataFrame:
    return clean_entity(raw_observations, OBSERVATIONS)


def read_silver(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three silver tables computed from a lake root's raw tables."""
    return (
        silver_patients(tables.read_table(spark, root, tables.RAW_PATIENTS)),
        silver_encounters(tables.read_table(spark, root, tables.RAW_ENCOUNTERS)),
        silver_observations(tables.read_table(spark, root, tables.RAW_OBSERVATIONS)),
    )


def silver_patients_of(spark: SparkSession, root: str) -> DataFrame:
    return silver_patients(tables.read_table(spark, root, tables.RAW_PATIENTS))


def silver_encounters_of(spark: SparkSession, root: str) -> DataFrame:
    return silver_encounters(tables.read_table(spark, root, tables.RAW_ENCOUNTERS))


def silver_observations_of(spark: SparkSession, root: str) -> DataFrame:
    return silver_observations(tables.read_table(spark, root, tables.RAW_OBSERVATIONS))


def publish_silver(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the silver table at path in full and return it as read back."""
    replace_parquet(df, path)
    return spark.read.parquet(path)


def build_silver_patients(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the raw patient table and replace the silver patient table as Parquet."""
    target = target or scratch_path(spark, "silver_patients")
    return publish_silver(spark, silver_patients_of(spark, root), target)


def build_silver_encounters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the raw encounter table and replace the silver encounter table as Parquet."""
    target = target or scratch_path(spark, "silver_encounters")
    return publish_silver(spark, silver_encounters_of(spark, root), target)


def build_silver_observations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the raw observation table and replace the silver observation table as Parquet."""
    target = target or scratch_path(spark, "silver_observations")
    return publish_silver(spark, silver_observations_of(spark, root), target)


# Reference SQL (DuckDB) for the three silver tables, as common table
# expressions over the raw tables; tests compare the jobs above with it.
_TS = ("CASE WHEN regexp_full_match(trim({c}, ' '), "
       "'(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:[T ](\\d{{2}}:\\d{{2}}:\\d{{2}}(?:\\.\\d{{1,6}})?)(?:Z|[+-]\\d{{2}}(?::?\\d{{2}})?)?)?') "
       "THEN try_cast(regexp_extract(trim({c}, ' '), '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
       "coalesce(nullif(regexp_extract(trim({c}, ' '), '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ](\\d{{2}}:\\d{{2}}:\\d{{2}}(?:\\.\\d{{1,6}})?)', 1), ''), '00:00:00') AS TIMESTAMP) END")
_DATE = ("CASE WHEN regexp_full_match(trim({c}, ' '), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
         "THEN try_cast(trim({c}, ' ') AS DATE) END")
_NUM = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+)(?:[eE][+-]?\\d+)?') "
        "THEN try_cast(trim({c}, ' ') AS DOUBLE) END")
_FLAG = ("CASE lower(trim({c}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END")


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _silver_cte(name: str, raw: str, cols: list[tuple[str, str]], key: str, required: list[str]) -> str:
    select = ",\n    ".join(f"{expr} AS {c}" for c, expr in cols)
    order = ", ".join(f"{c} ASC NULLS LAST" for c, _ in cols if c != key)
    keep = " AND ".join(f"{c} IS NOT NULL" for c in required)
    names = ", ".join(c for c, _ in cols)
    return (
        f"{name}_cleaned AS (\n  SELECT\n    {select}\n  FROM {raw}\n),\n"
        f"{name} AS (\n  SELECT {names} FROM (\n    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn\n"
        f"    FROM {name}_cleaned WHERE {key} IS NOT NULL\n  ) WHERE rn = 1 AND {keep}\n)"
    )


SILVER_PATIENTS_CTE = _silver_cte(
    "silver_patients", "raw_patients",
    [("patient_id", _t("patient_id")), ("given_name", _t("given_name")),
     ("family_name", _t("family_name")), ("gender", _t("gender")),
     ("birth_date", _DATE.format(c="birth_date")), ("city", _t("city")),
     ("source_system", _t("source_system")), ("source_file", _t("source_file")),
     ("landed_at", "landed_at")],
    "patient_id", ["patient_id"])

SILVER_ENCOUNTERS_CTE = _silver_cte(
    "silver_encounters", "raw_encounters",
    [("encounter_id", _t("encounter_id")), ("patient_id", _t("patient_id")),
     ("provider_id", _t("provider_id")), ("encounter_type", _t("encounter_type")),
     ("admit_time", _TS.format(c="admit_time")), ("discharge_time", _TS.format(c="discharge_time")),
     ("hospital_unit", _t("hospital_unit")), ("source_file", _t("source_file")),
     ("landed_at", "landed_at")],
    "encounter_id", ["encounter_id", "patient_id"])

SILVER_OBSERVATIONS_CTE = _silver_cte(
    "silver_observations", "raw_observations",
    [("observation_id", _t("observation_id")), ("patient_id", _t("patient_id")),
     ("encounter_id", _t("encounter_id")), ("observation_code", _t("observation_code")),
     ("observation_value", _NUM.format(c="observation_value")), ("unit", _t("unit")),
     ("effective_time", _TS.format(c="effective_time")),
     ("abnormal_flag", _FLAG.format(c="abnormal_flag")), ("source_file", _t("source_file")),
     ("landed_at", "landed_at")],
    "observation_id", ["observation_id", "patient_id"])

SILVER_CTES = {
    "patients": SILVER_PATIENTS_CTE,
    "encounters": SILVER_ENCOUNTERS_CTE,
    "observations": SILVER_OBSERVATIONS_CTE,
}


def with_silver(entities: list[str], body: str) -> str:
    """A reference query over the named silver tables."""
    return "WITH " + ",\n".join(SILVER_CTES[e] for e in entities) + "\n" + body


SILVER_PATIENTS_SQL = with_silver(["patients"], "SELECT * FROM silver_patients")
SILVER_ENCOUNTERS_SQL = with_silver(["encounters"], "SELECT * FROM silver_encounters")
SILVER_OBSERVATIONS_SQL = with_silver(["observations"], "SELECT * FROM silver_observations")
