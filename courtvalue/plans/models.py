"""Similarity, clustering and predictive models over player seasons.

* ``similar_players``: the five most similar other players of the same
  season by standardized statistics (exact nearest neighbours);
* ``similar_players_approx``: the same search probing only nearby cells;
* ``player_archetype_clusters``: k-means play-style archetypes;
* ``salary_regression_fit``: per-season least squares of salary on
  production, with each player's residual;
* ``fair_salary_model``: a gradient-boosted salary model and the most
  overpaid and underpaid players;
* ``breakout_prediction``: the chance that a player's VORP rises by more
  than 1 next season.

Feature tables come from Spark aggregations and joins; models use Spark
ML, which trains on the executors. Per-season least squares reduce each
season to its cross-product sums before a 5x5 solve.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtvalue.functions.seasons import season_year
from courtvalue.operators.grain import PLAYER_KEY, player_rows, player_rows_with_salary
from courtvalue.operators.neighbors import nearest_neighbors
from courtvalue.session import new_run_dir, stored
from courtvalue.sources import tables

VORP = "adv_value_over_replacement"
WS = "adv_win_shares"

# Statistics that describe a player's profile for similarity, in order.
SIMILARITY_METRICS = ["pg_points", "pg_rebounds", "pg_assists", "adv_player_efficiency_rating", WS, VORP]


def standardized_profiles(stats: DataFrame, min_games: int = 20) -> DataFrame:
    """Player seasons with >= ``min_games`` games and all similarity metrics,
    each metric standardized within the season (population deviation)."""
    rows = player_rows(stats).where(F.col("games_played") >= min_games)
    for metric in SIMILARITY_METRICS:
        rows = rows.where(F.col(metric).isNotNull())
    rows = rows.select(*PLAYER_KEY, *[F.col(m).cast(T.DoubleType()).alias(m) for m in SIMILARITY_METRICS])
    moments = rows.groupBy("season").agg(
        *[F.avg(m).alias(f"_mean_{m}") for m in SIMILARITY_METRICS],
        *[F.stddev_pop(m).alias(f"_sd_{m}") for m in SIMILARITY_METRICS],
    )
    z = [
        F.when(F.col(f"_sd_{m}") > 0, (F.col(m) - F.col(f"_mean_{m}")) / F.col(f"_sd_{m}"))
        .otherwise(F.lit(0.0))
        .alias(f"z_{m}")
        for m in SIMILARITY_METRICS
    ]
    return rows.join(moments, "season").select(*PLAYER_KEY, *z)


def similar_players(stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other names of the same season, exactly."""
    profiles = standardized_profiles(stats)
    dims = [f"z_{m}" for m in SIMILARITY_METRICS]
    return nearest_neighbors(profiles, "player_name", "season", dims, k=k)


def similar_players_approx(stats: DataFrame, k: int = 5, cell_size: int = 200, probes: int = 6) -> DataFrame:
    """Approximate nearest names: each player is compared only with its own
    cell and the ``probes`` nearest other cells."""
    profiles = standardized_profiles(stats)
    dims = [f"z_{m}" for m in SIMILARITY_METRICS]
    return nearest_neighbors(
        profiles, "player_name", "season", dims, k=k, cell_size=cell_size, approximate=True, probes=probes
    )


# Play-style features for archetypes.
ARCHETYPE_FEATURES = [
    "pg_points",
    "pg_rebounds",
    "pg_assists",
    "pg_steals",
    "pg_blocks",
    "pg_three_point_attempts",
    "adv_usage_pct",
    "adv_total_rebound_pct",
    "adv_assist_pct",
    "adv_block_pct",
]


def player_archetype_clusters(stats: DataFrame, k: int = 6, min_games: int = 20, seed: int = 7) -> DataFrame:
    """k-means archetypes over standardized play-style features of player seasons.

    Returns each player season's archetype and its distance to the centre.
    """
    rows = player_rows(stats).where(F.col("games_played") >= min_games)
    for feature in ARCHETYPE_FEATURES:
        rows = rows.where(F.col(feature).isNotNull())
    rows = rows.select(*PLAYER_KEY, *[F.col(f).cast(T.DoubleType()).alias(f) for f in ARCHETYPE_FEATURES])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ARCHETYPE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="archetype"),
        ]
    )
    model = pipeline.fit(rows)
    centres = model.stages[-1].clusterCenters()
    centre_rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    centre_df = rows.sparkSession.createDataFrame(centre_rows, "archetype int, _centre array<double>")
    assigned = model.transform(rows).withColumn("_f", vector_to_array("features"))
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("_f", "_centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return assigned.join(F.broadcast(centre_df), "archetype").select(
        *PLAYER_KEY, F.col("archetype").cast(T.IntegerType()).alias("archetype"), distance.alias("distance")
    )


# Regressors of salary (in millions) in the per-season least squares.
REGRESSORS = ["pg_points", WS, VORP, "age"]


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one season's normal equations from its cross-product sums."""
    p = len(REGRESSORS) + 1
    row = pdf.iloc[0]
    xtx = np.array([[row[f"xx_{i}_{j}"] for j in range(p)] for i in range(p)], dtype="float64")
    xty = np.array([row[f"xy_{i}"] for i in range(p)], dtype="float64")
    coef = [None] * p
    if np.linalg.matrix_rank(xtx) == p:
        coef = list(np.linalg.solve(xtx, xty))
    return pd.DataFrame([[row["season"], *coef]], columns=["season", *[f"b_{i}" for i in range(p)]])


def salary_regression_fit(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per-season ordinary least squares of salary (millions) on points, win
    shares, VORP and age; each player's predicted salary and residual.

    Each season is reduced to the sums of X'X and X'y by one aggregation,
    so only one small row per season reaches the solver.
    """
    rows = player_rows_with_salary(stats, salaries).where(F.col("salary") > 0)
    for col in REGRESSORS:
        rows = rows.where(F.col(col).isNotNull())
    xs = [F.lit(1.0)] + [F.col(c).cast(T.DoubleType()) for c in REGRESSORS]
    y = (F.col("salary") / F.lit(1e6)).cast(T.DoubleType())
    p = len(xs)
    sums = rows.groupBy("season").agg(
        *[F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(p)],
        *[F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(p)],
    )
    schema = "season string, " + ", ".join(f"b_{i} double" for i in range(p))
    coefficients = sums.groupBy("season").applyInPandas(_solve, schema)
    predicted = sum(F.col(f"b_{i}") * xs[i] for i in range(p))
    return rows.join(coefficients, "season").select(
        *PLAYER_KEY, predicted.alias("predicted"), (y - predicted).alias("residual")
    )


# Statistics the salary model and the breakout model learn from.
MODEL_FEATURES = [
    "age",
    "games_played",
    "games_started",
    "pg_minutes_played",
    "pg_points",
    "pg_rebounds",
    "pg_assists",
    "pg_steals",
    "pg_blocks",
    "adv_player_efficiency_rating",
    "adv_usage_pct",
    WS,
    "adv_box_plus_minus",
    VORP,
]


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.coalesce(F.col(c).cast(T.DoubleType()), F.lit(0.0)).alias(f"_x_{c}") for c in MODEL_FEATURES]
    )


def _assembler(*more: str) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_x_{c}" for c in MODEL_FEATURES] + list(more), outputCol="features")


def _holdout(fraction: float = 0.2) -> F.Column:
    """Deterministic held-out flag from a hash of the player season."""
    return F.pmod(F.xxhash64("player_name", "season"), F.lit(1000)) < int(fraction * 1000)


def fair_salary_model(stats: DataFrame, salaries: DataFrame, top: int = 10, seed: int = 7):
    """Train a salary model and rank each season's most overpaid and underpaid players.

    Returns (report, held-out metrics). The model trains on 80% of salaried
    player seasons and is scored on the other 20% (R² and RMSE in millions).
    The report lists, per season and direction, the ``top`` largest gaps
    between actual and predicted salary. The season's year is a feature, as pay levels rise over time.
    """
    rows = _features(player_rows_with_salary(stats, salaries).where(F.col("salary") > 0)).withColumn(
        "label", F.col("salary") / F.lit(1e6)
    ).withColumn("_test", _holdout()).withColumn("_year", F.coalesce(season_year(F.col("season")), F.lit(0)))
    pipeline = Pipeline(stages=[_assembler("_year"), GBTRegressor(maxIter=40, maxDepth=4, seed=seed)])
    model = pipeline.fit(rows.where(~F.col("_test")))
    scored = model.transform(rows)
    held_out = scored.where(F.col("_test"))
    metrics = {
        "r2": RegressionEvaluator(metricName="r2").evaluate(held_out),
        "rmse": RegressionEvaluator(metricName="rmse").evaluate(held_out),
    }
    gap = F.col("salary") / F.lit(1e6) - F.col("prediction")
    ranked = scored.select(
        *PLAYER_KEY,
        "salary",
        (F.col("prediction") * F.lit(1e6)).cast(T.LongType()).alias("predicted_salary"),
        gap.alias("gap_millions"),
        F.when(gap > 0, "overpaid").otherwise("underpaid").alias("direction"),
    )
    order = Window.partitionBy("season", "direction").orderBy(F.desc(F.abs("gap_millions")), "player_name")
    report = ranked.withColumn("rn", F.row_number().over(order).cast(T.IntegerType())).where(F.col("rn") <= top)
    return report, metrics


def breakout_examples(stats: DataFrame) -> DataFrame:
    """Player seasons with features and, where the next season year exists,
    ``label`` = 1 when VORP rose by more than 1."""
    needed = dict.fromkeys(["stat_id", *PLAYER_KEY, "team", *MODEL_FEATURES])
    rows = stored(player_rows(stats.select(*needed)), f"{new_run_dir(stats.sparkSession, 'breakout')}/players")
    rows = rows.withColumn("_year", season_year(F.col("season")))
    following = rows.groupBy(F.col("player_name").alias("_n"), F.col("_year").alias("_y")).agg(
        F.max(VORP).alias("_next_vorp")
    )
    joined = rows.join(
        following, (F.col("player_name") == F.col("_n")) & (F.col("_year") + 1 == F.col("_y")), "left"
    )
    label = F.when(F.col("_next_vorp").isNotNull() & F.col(VORP).isNotNull(), (F.col("_next_vorp") - F.col(VORP) > 1).cast("double"))
    return _features(joined.withColumn("label", label))


def breakout_prediction(stats: DataFrame, seed: int = 7):
    """Train on past seasons, test on the last labelled season year, and
    score the newest season year.

    Returns (predictions for the newest season, held-out area under ROC).
    """
    # Training and scoring read the examples many times.
    columns = [*PLAYER_KEY, "_year", "label", *[f"_x_{c}" for c in MODEL_FEATURES]]
    examples = breakout_examples(stats).where(F.col("_year").isNotNull()).select(*columns)
    examples = stored(examples, f"{new_run_dir(stats.sparkSession, 'breakout')}/examples")
    labelled = examples.where(F.col("label").isNotNull())
    last_labelled = labelled.agg(F.max("_year")).first()[0]
    newest = examples.agg(F.max("_year")).first()[0]
    train = labelled.where(F.col("_year") < last_labelled)
    test = labelled.where(F.col("_year") == last_labelled)
    pipeline = Pipeline(stages=[_assembler(), GBTClassifier(maxIter=30, maxDepth=4, seed=seed)])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    latest = model.transform(examples.where(F.col("_year") == newest))
    prob = vector_to_array("probability")[1]
    predictions = latest.select(
        *PLAYER_KEY,
        prob.alias("breakout_probability"),
        (prob > 0.5).cast(T.IntegerType()).alias("predicted_breakout"),
    )
    return predictions, auc


# ---------------------------------------------------------------- jobs


def similar_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_players(tables.stats(spark, tables_dir))


def similar_players_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_players_approx(tables.stats(spark, tables_dir))


def player_archetype_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_archetype_clusters(tables.stats(spark, tables_dir))


def salary_regression_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_regression_fit(tables.stats(spark, tables_dir), tables.salaries(spark, tables_dir))


def fair_salary_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    report, _ = fair_salary_model(tables.stats(spark, tables_dir), tables.salaries(spark, tables_dir))
    return report


def breakout_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, _ = breakout_prediction(tables.stats(spark, tables_dir))
    return predictions
