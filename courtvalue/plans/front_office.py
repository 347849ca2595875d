"""Reports for roster decisions: what production was worth, how rosters are built, who gained from moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtvalue.functions.numeric import ratio, round_half_away
from courtvalue.functions.seasons import season_year
from courtvalue.operators.grain import PLAYER_KEY, best_salary, player_rows_with_salary, preference, team_rows
from courtvalue.sources import tables

VORP = "adv_value_over_replacement"
WS = "adv_win_shares"


def surplus_value(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each player's win shares at the season's price of a win share, against the player's pay.

    The price is all pay divided by all win shares of the season's players who have both, so the
    surpluses of a season add up to zero. Without a positive price the three figures are NULL.
    """
    rows = player_rows_with_salary(stats, salaries).where(F.col("salary").isNotNull() & F.col(WS).isNotNull())
    rows = rows.select(*PLAYER_KEY, "team", "salary", WS)
    pay = F.col("salary").cast("decimal(19,0)")
    prices = rows.groupBy("season").agg(F.sum(pay).cast("decimal(19,0)").alias("_pay"), F.sum(WS).alias("_ws"))
    priced = rows.join(prices.where("_pay > 0 AND _ws > 0"), "season", "left")
    worth = F.col(WS) * F.col("_pay")
    return priced.select(
        *PLAYER_KEY,
        "team",
        "salary",
        F.col(WS).cast("double").alias("ws"),
        ratio("_pay", "_ws", 0).alias("ws_price"),
        ratio(worth, "_ws", 0).alias("market_value"),
        ratio(worth - pay * F.col("_ws"), "_ws", 0).alias("surplus"),
    )


def roster_construction(stats: DataFrame, salaries: DataFrame, top: int = 3) -> DataFrame:
    """How far each team's pay, minutes and win shares rest on its ``top`` members, and how old it is.

    Rows of a member that agree in games, minutes and win shares count once; others add up. Ages are
    weighted by minutes. The windows keep ``top`` rows a team, which Spark applies before the shuffle too.
    """
    team = ["season", "team"]
    minutes = F.coalesce("pg_minutes_played", F.lit(0)) * F.col("games_played")
    stints = team_rows(stats).groupBy(*team, "player_name", "games_played", "pg_minutes_played", WS).agg(F.max("age").alias("age"))
    members = stints.groupBy(*team, "player_name").agg(
        F.max("age").alias("age"), F.sum(minutes).alias("minutes"), F.sum(F.coalesce(WS, F.lit(0))).alias("ws")
    )
    members = members.join(best_salary(salaries).select(*PLAYER_KEY, "salary"), PLAYER_KEY, "left")
    aged = F.when(F.col("age").isNotNull(), F.col("minutes"))
    totals = members.groupBy(*team).agg(
        F.count("player_name").alias("roster_size"),
        F.sum("salary").alias("payroll"),
        F.sum("minutes").alias("_minutes"),
        F.sum("ws").alias("_ws"),
        F.sum(F.col("age") * aged).alias("_age"),
        F.sum(aged).alias("_aged"),
    )
    measures = {"pay": ("salary", "payroll"), "minutes": ("minutes", "_minutes"), "ws": ("ws", "_ws")}
    values = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(own).cast("decimal(28,3)").alias("value"))
        for name, (own, _) in measures.items()
    ])
    most = Window.partitionBy(*team, "measure").orderBy(F.desc_nulls_last("value"))
    leaders = members.select(*team, F.inline(values)).withColumn("_place", F.row_number().over(most)).where(F.col("_place") <= top)
    held = leaders.groupBy(*team).agg(*[F.sum(F.when(F.col("measure") == m, F.col("value"))).alias(f"_top_{m}") for m in measures])

    def share(part: str, whole: str, factor: int = 100):
        return F.when(F.col(whole) > 0, ratio(F.col(part) * factor, whole, 2))

    return totals.join(held, team).select(
        *team,
        "roster_size",
        "payroll",
        round_half_away("_ws", 2).alias("total_ws"),
        share("_age", "_aged", 1).alias("avg_age"),
        *[share(f"_top_{m}", whole).alias(f"top{top}_{m}_pct") for m, (_, whole) in measures.items()],
    )


def roster_move_balance(stats: DataFrame, salaries: DataFrame, franchises: DataFrame) -> DataFrame:
    """VORP and pay of the players who joined each franchise from another, against those who left for another.

    One row per franchise and year with a roster in that year and the one before; figures are of that year.
    """
    year = season_year(F.col("season")).alias("year")
    placed = stats.join(franchises.select(F.col("team_code").alias("team"), "franchise_id"), "team", "left")
    # A name is on few franchises a year, however many rows it has.
    players = placed.groupBy("player_name", year).agg(
        F.collect_set("franchise_id").alias("now"), F.max_by(VORP, preference()).alias("vorp")
    )
    pay = salaries.groupBy("player_name", year).agg(F.max("salary").alias("salary"))
    before = players.select("player_name", (F.col("year") + 1).alias("year"), F.col("now").alias("then"))
    both = players.join(before, ["player_name", "year"]).where("size(now) > 0 AND size(then) > 0")
    both = both.join(pay, ["player_name", "year"], "left").select(
        "year", F.array_except("now", "then").alias("came"), F.array_except("then", "now").alias("left"),
        F.coalesce("vorp", F.lit(0)).alias("vorp"), F.coalesce("salary", F.lit(0)).alias("salary"),
    )
    moves = both.select("year", "vorp", "salary", F.explode("came").alias("franchise_id"), F.lit(True).alias("came")).union(
        both.select("year", "vorp", "salary", F.explode("left"), F.lit(False))
    )

    def total(value, came: bool):
        return F.sum(F.when(F.col("came") == came, value))

    sums = moves.groupBy("franchise_id", "year").agg(
        total(F.lit(1), True).alias("arrivals"),
        total(F.lit(1), False).alias("departures"),
        total(F.col("vorp"), True).alias("vorp_in"),
        total(F.col("vorp"), False).alias("vorp_out"),
        total(F.col("salary"), True).alias("salary_in"),
        total(F.col("salary"), False).alias("salary_out"),
    )
    rosters = placed.where("franchise_id IS NOT NULL").select("franchise_id", year).distinct()
    rosters = rosters.join(rosters.select("franchise_id", (F.col("year") + 1).alias("year")), ["franchise_id", "year"])
    found = rosters.join(sums, ["franchise_id", "year"], "left").na.fill(0)
    vorp_in, vorp_out = (F.coalesce(c, F.lit(0)) for c in ("vorp_in", "vorp_out"))
    return found.select(
        "franchise_id",
        F.col("year").alias("season_year"),
        "arrivals",
        "departures",
        vorp_in.cast("double").alias("vorp_in"),
        vorp_out.cast("double").alias("vorp_out"),
        (vorp_in - vorp_out).cast("double").alias("vorp_balance"),
        "salary_in",
        "salary_out",
    )


def surplus_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surplus_value(tables.stats(spark, tables_dir), tables.salaries(spark, tables_dir))


def roster_construction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_construction(tables.stats(spark, tables_dir), tables.salaries(spark, tables_dir))


def roster_move_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_move_balance(
        tables.stats(spark, tables_dir), tables.salaries(spark, tables_dir), tables.franchises(spark, tables_dir)
    )
