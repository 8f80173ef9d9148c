"""A district win model: learn from earlier elections, score the latest one.

Spark ML logistic regression over candidate attributes known before the
vote: party, status, age, past wins, dual candidacy, endorsement, prefecture
and the number of candidates in the contest. Votes, shares and outcomes are
never features. Training and scoring are distributed; categories unseen in
training get their own bucket, and missing numbers are filled with training
means, so every scored row gets a probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.operators.contests import with_contest_stats
from ballotframe.plans.load import deduplicated_candidates
from ballotframe.sources.tables import run_dir

CATEGORIES = ("party_normalized", "status", "prefecture_code")
NUMBERS = ("age", "previous", "contest_size", "is_dual", "is_endorsed", "is_incumbent")
IDENTITY = ("election_year", "district_code", "name", "party_normalized", "votes")


def model_features(b: DataFrame) -> DataFrame:
    rows = with_contest_stats(b, {"contest_size": F.count(F.lit(1))})
    return rows.select(
        *IDENTITY, "status", "prefecture_code", "win_smd",
        F.col("age").cast("double").alias("age"),
        F.col("previous").cast("double").alias("previous"),
        F.coalesce(F.col("contest_size"), F.lit(1)).cast("double").alias("contest_size"),
        F.coalesce(F.col("duplicate"), F.lit(False)).cast("double").alias("is_dual"),
        F.col("recommended").isNotNull().cast("double").alias("is_endorsed"),
        (F.col("status") == "前").cast("double").alias("is_incumbent_raw"),
    ).withColumn("is_incumbent", F.coalesce(F.col("is_incumbent_raw"), F.lit(0.0))).drop("is_incumbent_raw")


def win_pipeline() -> Pipeline:
    stages = [
        Imputer(inputCols=["age", "previous"], outputCols=["age", "previous"], strategy="mean"),
        *[
            StringIndexer(inputCol=f"{c}_value", outputCol=f"{c}_index", handleInvalid="keep")
            for c in CATEGORIES
        ],
        OneHotEncoder(
            inputCols=[f"{c}_index" for c in CATEGORIES],
            outputCols=[f"{c}_vector" for c in CATEGORIES],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=[*NUMBERS, *[f"{c}_vector" for c in CATEGORIES]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    return Pipeline(stages=stages)


def _with_category_values(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_value": F.coalesce(F.col(c), F.lit("(missing)")) for c in CATEGORIES})


def win_model_of(b: DataFrame, score_year: int = 2024) -> DataFrame:
    """Score the rows of ``score_year``. The features are written once, as every stage of the model reads them."""
    spark = b.sparkSession
    run = run_dir(spark, "win_model")
    staged = f"{run}/features"
    _with_category_values(model_features(b)).write.parquet(staged)
    features = spark.read.parquet(staged)
    train = features.where(
        (F.col("election_year") < score_year) & F.col("win_smd").isNotNull()
    ).withColumn("label", F.col("win_smd").cast("double"))
    # A model just trained holds on to its session, which can't be sent to tasks once a load has counted its rows. One read back does not.
    win_pipeline().fit(train).save(f"{run}/model")
    scored = PipelineModel.load(f"{run}/model").transform(features.where(F.col("election_year") == score_year))
    return scored.select(
        *IDENTITY, vector_to_array("probability")[1].alias("win_probability")
    )


def win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probability for every 2024 candidate, from a model trained on earlier elections."""
    return win_model_of(deduplicated_candidates(spark, data_dir))
