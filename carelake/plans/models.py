"""Learned models over the silver tables, trained and scored with Spark ML.

Features are built with DataFrame aggregates; Spark ML fits the models on the
cluster.  Only model parameters (a few centres or coefficients, bounded by
the feature count or k) ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import hours_between
from carelake.operators.sequences import KeySequence
from carelake.plans.clinical import VITAL_CODES, completed_stays
from carelake.plans.silver import silver_encounters_of, silver_observations_of
from carelake.plans.stays import readmissions_30d
from carelake.session import cut_lineage

NULL_CATEGORY = "__null__"
HOLDOUT_DIGIT = "7"


def _categorical_stages(cols: list[str]) -> tuple[list, list[str]]:
    stages, outputs = [], []
    for c in cols:
        idx = StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
        enc = OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep")
        stages += [idx, enc]
        outputs.append(f"{c}_vec")
    return stages, outputs


def _with_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_cat": F.coalesce(F.col(c), F.lit(NULL_CATEGORY)) for c in cols})


def is_holdout(encounter_id: str = "encounter_id"):
    return F.col(encounter_id).endswith(HOLDOUT_DIGIT)


# ---------------------------------------------------------------- stay length

STAY_FEATURES = ["encounter_type", "hospital_unit", "provider_id"]


def stay_length_model(encounters: DataFrame, penalties: tuple[float, ...] = (1.0, 10.0, 100.0),
                      folds: int = 5, margin: float = 0.005) -> DataFrame:
    """Predict stay length in hours from type, unit and provider; score the held-out stays.

    Held-out stays are those whose id ends in 7; the rest train.  Candidates
    are ridge-regularised linear models over one-hot categories and the plain
    training mean.  Each is scored by k-fold cross-validation over the training
    stays (folds by a hash of the id); a model replaces the mean only when its
    cross-validated error is lower by more than ``margin`` (relative), so
    categories without real signal fall back to the mean.  The winner is
    refitted on all training stays.
    """
    stays = completed_stays(encounters).withColumn("label", hours_between("admit_time", "discharge_time"))
    data = _with_categories(stays.select("encounter_id", "label", *STAY_FEATURES), STAY_FEATURES)
    stages, vecs = _categorical_stages(STAY_FEATURES)
    train = data.filter(~is_holdout())
    if train.limit(1).count() == 0:
        return data.filter(is_holdout()).select("encounter_id", F.col("label").alias("actual_hours"),
                                                F.lit(None).cast("double").alias("predicted_hours"))
    encoding = Pipeline(stages=stages + [VectorAssembler(inputCols=vecs, outputCol="features")]).fit(train)
    encoded = cut_lineage(encoding.transform(data).select(
        "encounter_id", "label", "features", F.pmod(F.xxhash64("encounter_id"), F.lit(folds)).alias("_fold")))
    train = encoded.filter(~is_holdout())

    def cv_error(penalty: float | None) -> float:
        total = 0.0
        for k in range(folds):
            fit_part, val_part = train.filter(F.col("_fold") != k), train.filter(F.col("_fold") == k)
            if penalty is None:
                mean = fit_part.agg(F.avg("label")).first()[0]
                total += rmse(val_part.withColumn("prediction", F.lit(mean)), "label", "prediction")
            else:
                model = LinearRegression(featuresCol="features", labelCol="label", regParam=penalty,
                                         elasticNetParam=0.0).fit(fit_part)
                total += rmse(model.transform(val_part), "label", "prediction")
        return total / folds

    baseline = cv_error(None)
    best_penalty, best_err = None, baseline * (1.0 - margin)
    for penalty in penalties:
        err = cv_error(penalty)
        if err < best_err:
            best_penalty, best_err = penalty, err
    test = encoded.filter(is_holdout())
    if best_penalty is None:
        mean = train.agg(F.avg("label")).first()[0]
        scored = test.withColumn("prediction", F.lit(mean))
    else:
        scored = LinearRegression(featuresCol="features", labelCol="label", regParam=best_penalty,
                                  elasticNetParam=0.0).fit(train).transform(test)
    return scored.select("encounter_id", F.col("label").alias("actual_hours"),
                         F.col("prediction").cast("double").alias("predicted_hours"))


# ---------------------------------------------------------------- vital-sign clusters

def patient_vital_means(observations: DataFrame) -> DataFrame:
    """Per patient, the mean of each vital sign; only patients with all four."""
    obs = observations.filter(F.col("observation_value").isNotNull() & F.col("observation_code").isin(*VITAL_CODES))
    wide = obs.groupBy("patient_id").pivot("observation_code", list(VITAL_CODES)).agg(F.avg("observation_value"))
    wide = wide.select("patient_id", *[F.col(c).alias(f"mean_{c}") for c in VITAL_CODES])
    return wide.dropna(subset=[f"mean_{c}" for c in VITAL_CODES])


def _nearest(features: list[str], centres: list[tuple[int, list[float]]]):
    """Index of the nearest centre by Euclidean distance, ties to the lower id."""
    best = None
    for cid, centre in sorted(centres):
        dist = sum((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(features, centre))
        if best is None:
            best_d, best = dist, F.lit(cid)
        else:
            best = F.when(dist < best_d, F.lit(cid)).otherwise(best)
            best_d = F.least(dist, best_d)
    return best


def patient_vital_clusters(observations: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Four clusters of patients by standardised mean vital signs.

    Spark ML's k-means|| gives the starting centres; Lloyd rounds then run in
    DataFrames until no patient changes cluster, so every patient's own cluster
    centre (the mean of its members) is its nearest centre, ties to the lower id.
    """
    means = cut_lineage(patient_vital_means(observations))
    raw = [f"mean_{c}" for c in VITAL_CODES]
    if means.limit(1).count() == 0:
        return means.select("patient_id", F.lit(0).alias("cluster"), *raw)
    stats = means.agg(*[F.avg(c).alias(f"m_{c}") for c in raw], *[F.stddev_pop(c).alias(f"s_{c}") for c in raw]).first()
    zcols = [f"z_{c}" for c in raw]
    scaled = means.withColumns({
        f"z_{c}": ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])) if stats[f"s_{c}"] else F.lit(0.0)
        for c in raw})
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(scaled)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vec)
    assigned = cut_lineage(km.transform(vec).drop("features").withColumn("cluster", F.col("cluster").cast("int")))
    changed = 1
    while changed:
        centres = [(r["cluster"], [r[z] for z in zcols]) for r in
                   assigned.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in zcols]).collect()]
        moved = assigned.withColumn("_next", _nearest(zcols, centres).cast("int"))
        moved = cut_lineage(moved)
        changed = moved.filter(F.col("_next") != F.col("cluster")).limit(1).count()
        assigned = moved.drop("cluster").withColumnRenamed("_next", "cluster")
    return assigned.select("patient_id", "cluster", *raw)


# ---------------------------------------------------------------- readmission risk

def readmission_features(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per completed stay: label, stay length, prior stays and mean vitals of the stay."""
    labels = readmissions_30d(encounters).select("encounter_id", F.col("readmitted").cast("double").alias("label"))
    stays = completed_stays(encounters).withColumn("_one", F.lit(1))
    seq = KeySequence(stays, "patient_id", [F.col("admit_time"), F.col("encounter_id")])
    history = seq.running_sum(seq.rows, "_one", "_prior", inclusive=False).select(
        "encounter_id", "patient_id", "encounter_type", "hospital_unit",
        hours_between("admit_time", "discharge_time").alias("stay_hours"),
        F.col("_prior").cast("double").alias("prior_stays"))
    obs = observations.filter(F.col("encounter_id").isNotNull() & F.col("observation_value").isNotNull()
                              & F.col("observation_code").isin(*VITAL_CODES))
    vitals = obs.groupBy("encounter_id").pivot("observation_code", list(VITAL_CODES)).agg(F.avg("observation_value"))
    vitals = vitals.select("encounter_id", *[F.col(c).alias(f"vital_{c}") for c in VITAL_CODES])
    feats = history.join(labels, "encounter_id").join(vitals, "encounter_id", "left")
    return feats


def readmission_risk_model(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Logistic model of 30-day readmission; every completed stay gets a risk score.

    Stays whose id ends in 7 are held out of training.  Missing vitals are
    replaced by the training mean and flagged.
    """
    feats = cut_lineage(readmission_features(encounters, observations))
    vital_cols = [f"vital_{c}" for c in VITAL_CODES]
    train = feats.filter(~is_holdout())
    if train.select("label").distinct().count() < 2:
        return feats.select("encounter_id", "patient_id", F.col("label").cast("boolean").alias("readmitted"),
                            F.lit(None).cast("double").alias("risk"),
                            F.when(is_holdout(), F.lit("holdout")).otherwise(F.lit("train")).alias("split"))
    fill = train.agg(*[F.avg(c).alias(c) for c in vital_cols]).first().asDict()
    prepared = feats.withColumns({
        **{f"{c}_missing": F.col(c).isNull().cast("double") for c in vital_cols},
        **{c: F.coalesce(F.col(c), F.lit(float(fill[c] if fill[c] is not None else 0.0))) for c in vital_cols}})
    prepared = _with_categories(prepared, ["encounter_type", "hospital_unit"])
    stages, vecs = _categorical_stages(["encounter_type", "hospital_unit"])
    numeric = ["stay_hours", "prior_stays", *vital_cols, *[f"{c}_missing" for c in vital_cols]]
    assembler = VectorAssembler(inputCols=vecs + numeric, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    model = Pipeline(stages=stages + [assembler, lr]).fit(prepared.filter(~is_holdout()))
    scored = model.transform(prepared)
    return scored.select("encounter_id", "patient_id", F.col("label").cast("boolean").alias("readmitted"),
                         vector_to_array("probability")[1].alias("risk"),
                         F.when(is_holdout(), F.lit("holdout")).otherwise(F.lit("train")).alias("split"))


def rmse(df: DataFrame, actual: str, predicted: str) -> float:
    value = df.agg(F.avg((F.col(actual) - F.col(predicted)) ** 2)).first()[0]
    return math.sqrt(value) if value is not None else float("nan")


# ---------------------------------------------------------------- jobs over a lake root

def build_stay_length_model(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_model(silver_encounters_of(spark, root))


def build_patient_vital_clusters(spark: SparkSession, root: str) -> DataFrame:
    return patient_vital_clusters(silver_observations_of(spark, root))


def build_readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return readmission_risk_model(silver_encounters_of(spark, root), silver_observations_of(spark, root))
