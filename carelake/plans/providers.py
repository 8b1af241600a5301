"""Provider networks: who shares patients, and where patients are handed on to.

Providers are linked through their patients.  Every provider is
linked to the least provider of each of their patients, which joins the same components; referral rank is a
weighted PageRank over hand-offs between consecutive encounters of a patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.graph import connected_components, pagerank
from carelake.operators.sequences import KeySequence
from carelake.plans.silver import silver_encounters_of


def provider_components(encounters: DataFrame) -> DataFrame:
    """Each provider's component (its least provider id) and the component's size."""
    seen = encounters.filter(F.col("provider_id").isNotNull() & F.col("patient_id").isNotNull())
    least = seen.groupBy("patient_id").agg(F.min("provider_id").alias("least"))
    links = seen.join(least, "patient_id").select("provider_id", "least").distinct()
    parts = connected_components(links, "provider_id", "least").withColumnRenamed("node", "provider_id")
    comp = links.select("provider_id").distinct().join(parts, "provider_id", "left") \
        .select("provider_id", F.coalesce("component", "provider_id").alias("component_id"))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("provider_id", "component_id", "component_size")


def handoff_edges(encounters: DataFrame) -> DataFrame:
    """Weighted edges earlier provider -> later provider between consecutive encounters of a patient."""
    enc = encounters.filter(F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()
                            & F.col("admit_time").isNotNull())
    seq = KeySequence(enc.select("patient_id", "encounter_id", "admit_time", "provider_id"), "patient_id",
                      [F.col("admit_time"), F.col("encounter_id")])
    pairs = seq.previous(seq.rows, "provider_id", "src").select("src", F.col("provider_id").alias("dst"))
    return pairs.filter(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))) \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def provider_referral_rank(encounters: DataFrame, damping: float = 0.85) -> DataFrame:
    enc = encounters.filter(F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()
                            & F.col("admit_time").isNotNull())
    nodes = enc.select(F.col("provider_id").alias("node")).distinct()
    ranks = pagerank(nodes, handoff_edges(enc), damping=damping)
    return ranks.select(F.col("node").alias("provider_id"), "rank")


def build_provider_components(spark: SparkSession, root: str) -> DataFrame:
    return provider_components(silver_encounters_of(spark, root))


def build_provider_referral_rank(spark: SparkSession, root: str) -> DataFrame:
    return provider_referral_rank(silver_encounters_of(spark, root))
