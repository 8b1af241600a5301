"""Patient history: every version of a patient's record with the period in which it was current.

The registration systems resend patients whenever something changes. The silver table keeps one row per patient; this job
keeps them all, so that a question about a past day meets the record as it was then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.operators.relational import first_per_key
from carelake.operators.sequences import KeySequence
from carelake.plans.entities import PATIENTS
from carelake.plans.silver import cleaned_columns, publish_silver, with_silver
from carelake.session import scratch_path

TRACKED = ("given_name", "family_name", "gender", "birth_date", "city", "source_system")


def patient_history(raw_patients: DataFrame) -> DataFrame:
    """One row per patient and version, with ``valid_from`` and ``valid_to`` (NULL for the current version).

    Rows of a patient follow each other by ``landed_at``; of rows that landed at the same time the first in the
    silver table's order counts. A version begins where a tracked column differs from the row before, two NULLs being
    equal. Rows without a patient id are left out.
    """
    rows = cleaned_columns(raw_patients, PATIENTS).filter(F.col("patient_id").isNotNull())
    arrivals = first_per_key(rows, ["patient_id", "landed_at"], PATIENTS.survivor_order)
    record = F.struct(*TRACKED)
    seq = KeySequence(arrivals.select("patient_id", "landed_at", record.alias("record")), "patient_id", [F.col("landed_at")])
    before = seq.previous(seq.rows, "record", "before")
    opens = before.withColumn("opens", (~F.col("record").eqNullSafe(F.col("before"))).cast("int"))
    numbered = seq.running_sum(opens, "opens", "version").filter("opens = 1")
    versions = numbered.select("patient_id", F.col("version").cast("long").alias("version"), "record.*", F.col("landed_at").alias("valid_from"))
    ends = versions.select("patient_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["patient_id", "version"], "left")


def record_at(history: DataFrame, moment) -> DataFrame:
    """The version of each patient that was current at ``moment`` (a wall-clock column or literal)."""
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def build_patient_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the history table from all landed patient rows and return it as stored."""
    target = target or scratch_path(spark, "patient_history")
    return publish_silver(spark, patient_history(tables.read_table(spark, root, tables.RAW_PATIENTS)), target)


PATIENT_HISTORY_SQL = with_silver(["patients"], """,
arrivals AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, landed_at ORDER BY given_name NULLS LAST, family_name NULLS LAST,
                                 gender NULLS LAST, birth_date NULLS LAST, city NULLS LAST, source_system NULLS LAST,
                                 source_file NULLS LAST) AS n
    FROM silver_patients_cleaned WHERE patient_id IS NOT NULL) WHERE n = 1),
marked AS (SELECT *, row_number() OVER w = 1 OR (given_name, family_name, gender, birth_date, city, source_system)
               IS DISTINCT FROM lag((given_name, family_name, gender, birth_date, city, source_system)) OVER w AS opens
           FROM arrivals WINDOW w AS (PARTITION BY patient_id ORDER BY landed_at))
SELECT patient_id, row_number() OVER v AS version, given_name, family_name, gender, birth_date, city, source_system,
       landed_at AS valid_from, lead(landed_at) OVER v AS valid_to
FROM marked WHERE opens WINDOW v AS (PARTITION BY patient_id ORDER BY landed_at)
""")
