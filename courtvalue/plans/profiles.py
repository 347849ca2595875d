"""The player profile table: who played, from when to when, where and in which position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtvalue.functions.seasons import season_year, short_season
from courtvalue.operators.grain import is_total_team
from courtvalue.plans.quality import primary_position
from courtvalue.session import job_dir
from courtvalue.sources import tables
from courtvalue.sources.versioned import Store

PERSON = ["player_name", "born"]

#: Stands for an unknown year of birth in joins.
UNKNOWN = -1


def player_profiles(stats: DataFrame) -> DataFrame:
    """One row per person: a name, without outer spaces, and a year of birth as season and age give it.

    Rows without age belong to the name's only person, or else to a person of unknown birth. Season-total rows
    name no team and no position.
    """
    rows = stats.select(
        F.trim("player_name").alias("player_name"),
        (season_year(F.col("season")) - F.col("age")).alias("own_year"),
        short_season(F.col("season")).alias("season"),
        "team",
        primary_position(F.col("position")).alias("position"),
        "games_played",
        "stat_id",
        (~is_total_team(F.col("team"))).alias("real"),
    )
    only = rows.groupBy("player_name").agg(F.min("own_year").alias("low"), F.max("own_year").alias("high"))
    only = only.where("low = high").select("player_name", F.col("low").alias("only_year"))
    rows = rows.join(only, "player_name", "left").withColumn("born", F.coalesce("own_year", "only_year", F.lit(UNKNOWN)))

    people = rows.groupBy(*PERSON).agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"),
    )
    main = F.struct("games_played", -F.col("stat_id"))
    teams = rows.where("real").groupBy(*PERSON, "season").agg(F.max_by("team", main).alias("last_team"))
    games = rows.where("real AND position IS NOT NULL").groupBy(*PERSON, "position").agg(F.sum("games_played").alias("games"))
    most = Window.partitionBy(*PERSON).orderBy(F.desc("games"), "position")
    positions = games.withColumn("place", F.row_number().over(most)).where("place = 1").select(*PERSON, "position")

    last = teams.withColumnRenamed("season", "last_season")
    joined = people.join(positions, PERSON, "left").join(last, [*PERSON, "last_season"], "left")
    birth_year = F.when(F.col("born") != UNKNOWN, F.col("born")).alias("birth_year")
    return joined.select("player_name", birth_year, "position", "first_season", "last_season", "seasons", "last_team")


def player_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile table and return it."""
    store = Store(spark, job_dir(spark, "player_profiles", tables_dir))
    store.write(player_profiles(tables.stats(spark, tables_dir)), "player_profiles")
    store.commit()
    return store.read("player_profiles")
