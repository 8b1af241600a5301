"""FHIR documents of stays and readings that refer to the exported patients."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.silver import silver_encounters_of, silver_observations_of
from carelake.session import scratch_path


def known(*fields: Column) -> Column:
    """An object of the fields, or NULL if all of them are NULL, so that no empty object is written."""
    return F.when(reduce(or_, [field.isNotNull() for field in fields]), F.struct(*fields))


def listed(item: Column) -> Column:
    """An array of one item, or NULL without one."""
    return F.when(item.isNotNull(), F.array(item))


def reference(kind: str, id_col: str) -> Column:
    """A reference to another document, or NULL for a NULL id."""
    return known(F.concat(F.lit(f"{kind}/"), F.col(id_col)).alias("reference"))


def instant(time: str, zone: str) -> Column:
    """ISO text with the zone at its end, and six fraction digits unless they are all zero."""
    whole = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(time, ".SSSSSS")
    return F.concat(whole, F.when(fraction != ".000000", fraction).otherwise(""), F.lit(zone))


def encounter_resources(encounters: DataFrame, zone: str = "Z") -> DataFrame:
    """One FHIR ``Encounter`` per stay, as compact JSON; a stay without discharge is in progress."""
    resource = F.struct(
        F.lit("Encounter").alias("resourceType"), F.col("encounter_id").alias("id"),
        F.when(F.col("discharge_time").isNull(), "in-progress").otherwise("finished").alias("status"),
        known(F.col("encounter_type").alias("display")).alias("class"),
        reference("Patient", "patient_id").alias("subject"),
        listed(known(reference("Practitioner", "provider_id").alias("individual"))).alias("participant"),
        known(instant("admit_time", zone).alias("start"), instant("discharge_time", zone).alias("end")).alias("period"),
        listed(known(known(F.col("hospital_unit").alias("display")).alias("location"))).alias("location"))
    return encounters.select(F.lit("Encounter").alias("resource_type"), F.col("encounter_id").alias("resource_id"), F.to_json(resource).alias("resource"))


def observation_resources(observations: DataFrame, zone: str = "Z") -> DataFrame:
    """One FHIR ``Observation`` per reading, as compact JSON; only abnormal ones have an interpretation."""
    resource = F.struct(
        F.lit("Observation").alias("resourceType"), F.col("observation_id").alias("id"), F.lit("final").alias("status"),
        known(F.col("observation_code").alias("text")).alias("code"),
        reference("Patient", "patient_id").alias("subject"), reference("Encounter", "encounter_id").alias("encounter"),
        instant("effective_time", zone).alias("effectiveDateTime"),
        known(F.col("observation_value").alias("value"), F.col("unit").alias("unit")).alias("valueQuantity"),
        F.when(F.col("abnormal_flag"), F.array(F.struct(F.lit("abnormal").alias("text")))).alias("interpretation"))
    return observations.select(F.lit("Observation").alias("resource_type"), F.col("observation_id").alias("resource_id"), F.to_json(resource).alias("resource"))


def build_fhir_clinical_export(spark: SparkSession, root: str, target: str | None = None, zone: str = "Z") -> DataFrame:
    """Write stays and readings as newline-delimited JSON, one folder per resource type, and return the documents as written."""
    target = target or scratch_path(spark, "fhir_clinical")
    documents = {"Encounter": encounter_resources(silver_encounters_of(spark, root), zone),
                 "Observation": observation_resources(silver_observations_of(spark, root), zone)}
    written = []
    for kind, resources in documents.items():
        resources.select("resource").write.mode("overwrite").text(f"{target}/{kind}")
        back = spark.read.text(f"{target}/{kind}")
        written.append(back.select(F.lit(kind).alias("resource_type"), F.get_json_object("value", "$.id").alias("resource_id"), F.col("value").alias("resource")))
    return written[0].unionByName(written[1])
