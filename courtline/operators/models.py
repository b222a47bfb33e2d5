"""Learned models over game plays: shot make probability, home win probability and shooting spots.

Models are Spark ML pipelines trained on the distributed training rows; fitted pipelines and their test
metrics are stored under a model folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import shots
from courtline.functions.dates import clock_seconds
from courtline.session import checkpoint_dir

TRAIN_SEASONS = (2021, 2022, 2023)
TEST_SEASON = 2024
PERIOD_SECONDS = 720


#: Words that name kinds of shots; every other word before ': Made' or ': Missed' belongs to the shooter's name.
KIND_WORDS = ["3pt", "alley", "back", "bank", "cutting", "driving", "dunk", "fadeaway", "finger", "floating", "hook", "jump", "layup",
              "oop", "pullup", "putback", "reverse", "roll", "running", "shot", "step", "tip", "turnaround"]


def _kind_words(description):
    """Lower-case words of the shot kind, without the score prefix in brackets and the whole name of the shooter."""
    kind = F.regexp_extract(description, r"^(?:\[[^\]]*\]\s*)?(.*?):\s*(?:Made|Missed)", 1)
    return F.coalesce(F.filter(F.split(F.lower(kind), r"\s+"), lambda word: word.isin(KIND_WORDS)), F.array().cast("array<string>"))


def shot_features(plays: DataFrame) -> DataFrame:
    located = plays.filter(
        F.col("etype").isin(1, 2) & (F.col("pid") != 0) & F.col("locX").isNotNull() & F.col("locY").isNotNull()
    )
    return located.select(
        "game_id", F.col("evt").cast("int").alias("evt"), "season",
        (F.col("etype") == 1).cast("double").alias("label"),
        F.col("locX").cast("double").alias("loc_x"),
        F.col("locY").cast("double").alias("loc_y"),
        F.abs(F.col("locX")).cast("double").alias("abs_x"),
        shots.distance_ft(F.col("locX"), F.col("locY")).alias("distance"),
        shots.contains(F.col("de"), shots.THREE_POINT).cast("double").alias("three"),
        F.coalesce(F.col("p"), F.lit(4)).cast("double").alias("period"),
        F.coalesce(clock_seconds(F.col("cl")), F.lit(360.0)).alias("clock"),
        _kind_words(F.col("de")).alias("kind_words"),
    )


def _calibration(predictions: DataFrame, label: str = "label") -> dict:
    row = predictions.agg(F.avg("prob").alias("mean_prob"), F.avg(label).alias("rate"), F.count("*").alias("n")).first()
    return {"mean_prob": row["mean_prob"], "observed_rate": row["rate"], "rows": row["n"]}


def _store(model, metrics: dict, model_dir: str | None, spark) -> None:
    if not model_dir:
        return
    model.write().overwrite().save(f"{model_dir}/model")
    spark.createDataFrame([{k: float(v) for k, v in metrics.items()}]).coalesce(1).write.mode("overwrite").json(
        f"{model_dir}/metrics"
    )


def shot_make_model(plays: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Logistic regression of make probability from location, distance, three-point flag, shot kind
    words, period and clock; trained on the training seasons, scored on the test season."""
    # Training passes and scoring all read the features; a checkpoint computes them once.
    checkpoint_dir(plays.sparkSession)
    data = shot_features(plays).checkpoint(eager=True)
    train = data.filter(F.col("season").isin(*TRAIN_SEASONS))
    test = data.filter(F.col("season") == TEST_SEASON)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="kind_words", outputCol="kind_tf", numFeatures=512, binary=True),
        VectorAssembler(
            inputCols=["loc_x", "loc_y", "abs_x", "distance", "three", "period", "clock", "kind_tf"],
            outputCol="features",
        ),
        LogisticRegression(maxIter=200, regParam=0.001, standardization=True),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("prob", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    metrics = {"auc": auc, **_calibration(scored)}
    _store(model, metrics, model_dir, plays.sparkSession)
    return scored.select("game_id", "evt", "prob"), metrics


def game_states(plays: DataFrame, scores: DataFrame) -> DataFrame:
    decided = scores.filter(F.col("winner_team_id").isNotNull()).select(
        "game_id", (F.col("winner_team_id") == F.col("home_team_id")).cast("double").alias("label")
    )
    states = plays.filter(F.col("hs").isNotNull() & F.col("vs").isNotNull()).join(decided, "game_id")
    seconds = F.coalesce(clock_seconds(F.col("cl")), F.lit(0.0))
    period = F.coalesce(F.col("p"), F.lit(1))
    remaining = F.greatest(F.lit(4) - period, F.lit(0)) * PERIOD_SECONDS + seconds
    margin = (F.col("hs") - F.col("vs")).cast("double")
    return states.select(
        "game_id", F.col("evt").cast("int").alias("evt"), "season", "label",
        margin.alias("margin"),
        period.cast("double").alias("period"),
        seconds.alias("seconds"),
        remaining.alias("remaining"),
        (margin / F.sqrt(remaining / 60.0 + 1.0)).alias("margin_per_root_minute"),
    )


def win_probability_model(plays: DataFrame, scores: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Logistic regression of the home win from the margin, period and clock after each play."""
    checkpoint_dir(plays.sparkSession)
    data = game_states(plays, scores).checkpoint(eager=True)
    train = data.filter(F.col("season").isin(*TRAIN_SEASONS))
    test = data.filter(F.col("season") == TEST_SEASON)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["margin", "period", "seconds", "remaining", "margin_per_root_minute"],
                        outputCol="features"),
        LogisticRegression(maxIter=200, regParam=0.0),
    ])
    model = pipeline.fit(train)
    base_rate = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("prob", vector_to_array("probability")[1])
    brier = scored.agg(
        F.avg((F.col("prob") - F.col("label")) ** 2).alias("brier"),
        F.avg((F.lit(base_rate) - F.col("label")) ** 2).alias("baseline"),
    ).first()
    metrics = {"brier": brier["brier"], "baseline_brier": brier["baseline"], "train_home_rate": base_rate}
    _store(model, metrics, model_dir, plays.sparkSession)
    return scored.select("game_id", "evt", "prob"), metrics


def shot_location_clusters(plays: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Typical shooting spots per season: k-means on shot locations (in feet), with each spot's centre,
    attempts, accuracy and three-point share.  One distributed fit per season."""
    located = plays.filter(F.col("etype").isin(1, 2) & F.col("locX").isNotNull() & F.col("locY").isNotNull()).select(
        "season", (F.col("locX") / shots.UNITS_PER_FOOT).alias("x_ft"), (F.col("locY") / shots.UNITS_PER_FOOT).alias("y_ft"),
        (F.col("etype") == 1).alias("made"), shots.contains(F.col("de"), shots.THREE_POINT).alias("three"),
    )
    checkpoint_dir(plays.sparkSession)
    assembled = VectorAssembler(inputCols=["x_ft", "y_ft"], outputCol="features").transform(located).checkpoint(
        eager=True
    )
    seasons = sorted(r[0] for r in assembled.select("season").distinct().collect() if r[0] is not None)
    described = None
    for season in seasons:
        rows = assembled.filter(F.col("season") == season)
        model = KMeans(k=k, seed=seed, maxIter=50).fit(rows)
        clustered = model.transform(rows).groupBy("season", F.col("prediction").alias("cluster")).agg(
            F.avg("x_ft").alias("center_x_ft"),
            F.avg("y_ft").alias("center_y_ft"),
            F.count("*").alias("shots"),
            F.count_if("made").alias("made"),
            F.avg(F.col("three").cast("double")).alias("three_share"),
        )
        described = clustered if described is None else described.unionByName(clustered)
    if described is None:
        return located.sparkSession.createDataFrame(
            [], "season int, cluster int, center_x_ft double, center_y_ft double, shots bigint, made bigint, "
                "three_share double, center_distance_ft double, pct double"
        )
    return described.select(
        "season", F.col("cluster").cast("int"), "center_x_ft", "center_y_ft",
        F.sqrt(F.col("center_x_ft") ** 2 + F.col("center_y_ft") ** 2).alias("center_distance_ft"),
        "shots", "made", shots.ratio(F.col("made"), F.col("shots")).alias("pct"), "three_share",
    )
