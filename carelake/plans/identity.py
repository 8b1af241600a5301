"""Patient identity: pairs of patient ids that look like the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.names import match_form_col
from carelake.plans.silver import silver_patients_of


def patient_duplicate_candidates(patients: DataFrame) -> DataFrame:
    """Pairs (a < b) of distinct patients with equal birth date and equal name match forms.

    The match forms are computed once per patient, then the pairs come from an
    equi-join on (given form, family form, birth date); adaptive execution
    splits a skewed join key across tasks.
    """
    pts = patients.filter(F.col("birth_date").isNotNull() & F.col("given_name").isNotNull()
                          & F.col("family_name").isNotNull()) \
        .select("patient_id", "birth_date", match_form_col("given_name").alias("g"),
                match_form_col("family_name").alias("f"))
    a = pts.select(F.col("patient_id").alias("patient_id_a"), "birth_date", "g", "f")
    b = pts.select(F.col("patient_id").alias("patient_id_b"), "birth_date", "g", "f")
    pairs = a.join(b, ["birth_date", "g", "f"]).filter(F.col("patient_id_a") < F.col("patient_id_b"))
    return pairs.select("patient_id_a", "patient_id_b", "birth_date",
                        F.concat_ws(" ", "g", "f").alias("match_name"))


def build_patient_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    return patient_duplicate_candidates(silver_patients_of(spark, root))
