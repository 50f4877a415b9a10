"""Survival classifier: learn survival from the other passenger columns.

A Spark ML pipeline (feature preparation, imputation, one-hot encoding and a
logistic regression trained with distributed L-BFGS). Each fitting stage is
one pass over the training rows: all categories are indexed together and
both numeric columns imputed together. Rows are split into
training and held-out sets by a hash of PassengerId, so the split is
reproducible and needs no driver-side sampling. Every passenger is scored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.missing import nan_to_null
from tablekit.sources.tables import load_table

# Share of passengers (by hash bucket out of 10) used for training.
TRAIN_BUCKETS = 8

_CATEGORIES = ("sex_key", "embarked_key", "title_key")
CATEGORY_FEATURES = 256
_NUMERIC = ("Pclass", "SibSp", "Parch", "age", "fare", "age_missing", "fare_missing", "has_cabin")


def in_training(passenger_id: Column) -> Column:
    """Whether a passenger belongs to the training set (a fixed hash split)."""
    return F.pmod(F.xxhash64(passenger_id), F.lit(10)) < TRAIN_BUCKETS


def passenger_features(passengers: DataFrame) -> DataFrame:
    """Model inputs: cleaned categories, raw counts and missing-value flags."""
    age, fare = nan_to_null("Age"), nan_to_null("Fare")
    title = F.regexp_extract(F.col("Name"), r",\s*([^.]+)\.", 1)
    return passengers.select(
        "PassengerId",
        F.col("Survived").cast("double").alias("label"),
        F.coalesce(F.col("Pclass").cast("double"), F.lit(0.0)).alias("Pclass"),
        F.coalesce(F.col("SibSp").cast("double"), F.lit(0.0)).alias("SibSp"),
        F.coalesce(F.col("Parch").cast("double"), F.lit(0.0)).alias("Parch"),
        age.alias("age"),
        fare.alias("fare"),
        age.isNull().cast("double").alias("age_missing"),
        fare.isNull().cast("double").alias("fare_missing"),
        F.col("Cabin").isNotNull().cast("double").alias("has_cabin"),
        F.coalesce(F.lower(F.trim(F.col("Sex"))), F.lit("unknown")).alias("sex_key"),
        F.coalesce(F.col("Embarked"), F.lit("unknown")).alias("embarked_key"),
        F.when(title != "", title).otherwise(F.lit("none")).alias("title_key"),
    )


def survival_pipeline() -> Pipeline:
    # Hashing gives the categories a fixed number of features, however many titles the names hold.
    hasher = FeatureHasher(inputCols=list(_CATEGORIES), outputCol="categories", numFeatures=CATEGORY_FEATURES)
    imputer = Imputer(inputCols=["age", "fare"], outputCols=["age", "fare"], strategy="median")
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC, "categories"], outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[hasher, imputer, assembler, model])


def train_survival_model(passengers: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training share of labelled passengers.

    The fitting stages each pass over the training rows (imputing,
    then the optimiser's iterations), so those rows are kept in executor
    memory (spilling to disk) for the fit and released afterwards. A lost
    block is recomputed from the scan.
    """
    features = passenger_features(passengers)
    train = features.filter(in_training(F.col("PassengerId")) & F.col("label").isNotNull())
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return survival_pipeline().fit(train)
    finally:
        train.unpersist()


def survival_classifier(passengers: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Every passenger with its survival probability and predicted class.

    Columns: PassengerId, Survived, in_training, p_survived, predicted.
    """
    fitted = model or train_survival_model(passengers)
    scored = fitted.transform(passenger_features(passengers))
    return scored.select(
        "PassengerId",
        F.col("label").cast("int").alias("Survived"),
        in_training(F.col("PassengerId")).alias("in_training"),
        vector_to_array("probability")[1].alias("p_survived"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy on the held-out passengers, next to always guessing the majority class."""
    held = scored.filter(~F.col("in_training") & F.col("Survived").isNotNull())
    return held.agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.avg((F.col("predicted") == F.col("Survived")).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col("Survived").cast("double")), 1 - F.avg(F.col("Survived").cast("double"))).alias(
            "majority_accuracy"
        ),
    )


def survival_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival_classifier(load_table(spark, tables_dir, "passengers"))
