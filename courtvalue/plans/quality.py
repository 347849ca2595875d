"""Data-quality checks on the stats, salary and feed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtvalue.functions.seasons import is_valid_season
from courtvalue.operators.grain import PLAYER_KEY, TOTAL_TEAM_PATTERN, is_total_team
from courtvalue.operators.latest import latest_per_key
from courtvalue.operators.ranking import rank_in_group
from courtvalue.session import new_run_dir
from courtvalue.sources import tables

SALARY_BUCKET = 250_000
STATS_KEY = ["player_name", "season", "team"]


def moved_player_total_check(stats: DataFrame) -> DataFrame:
    """Season-total rows checked against the sum of the player's team rows."""
    real = ~is_total_team(F.col("team"))
    parts = stats.groupBy(*PLAYER_KEY).agg(
        F.count(F.when(real, 1)).alias("team_rows"),
        F.sum(F.when(real, F.col("games_played"))).alias("_games"),
        F.sum(F.when(real, F.col("total_points"))).alias("_points"),
    )
    totals = stats.where(is_total_team(F.col("team")))
    joined = totals.join(parts, PLAYER_KEY, "left")
    digits = F.regexp_extract(F.col("team"), r"^([0-9]+)TM$", 1).cast(T.LongType())
    games_gap = (F.col("games_played") - F.col("_games")).cast(T.LongType())
    points_gap = (F.col("total_points") - F.col("_points")).cast(T.LongType())
    ok = (F.col("team_rows") == digits) & (games_gap == 0) & (points_gap == 0)
    return joined.select(
        "stat_id",
        "player_name",
        "season",
        "team",
        F.coalesce(F.col("team_rows"), F.lit(0)).cast(T.LongType()).alias("team_rows"),
        games_gap.alias("games_gap"),
        points_gap.alias("points_gap"),
        F.when(F.coalesce(ok, F.lit(False)), 1).otherwise(0).alias("ok"),
    )


def _duplicates(df: DataFrame, table: str, key: list[str], ignore: list[str]) -> DataFrame:
    rest = F.struct(*[F.col(c) for c in df.columns if c not in key and c not in ignore])
    grouped = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.min(rest).alias("_lo"), F.max(rest).alias("_hi")
    )
    return grouped.where(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[F.col(c) for c in key]).alias("key_text"),
        "rows",
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), 1).otherwise(0).alias("identical"),
    )


def duplicate_key_report(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Keys seen more than once, and whether their rows agree apart from id and load time.

    Agreement is the smallest and the largest row of the key being equal,
    found in one aggregation pass.
    """
    return _duplicates(stats, "player_merged_stats", STATS_KEY, ["stat_id", "loaded_at"]).unionByName(
        _duplicates(salaries, "player_salaries", PLAYER_KEY, ["salary_id", "updated_at"])
    )


def salary_rank(salaries: DataFrame) -> DataFrame:
    """Rank of each known salary within its season, highest first, ties sharing a rank."""
    paid = salaries.where(F.col("salary").isNotNull()).select("salary_id", "season", "salary")
    ranked = rank_in_group(
        paid, ["season"], "salary", F.floor(F.col("salary") / F.lit(SALARY_BUCKET)), rank_col="salary_rank"
    )
    return ranked.select("salary_id", "season", "salary", "salary_rank")


def salary_rank_check(salaries: DataFrame) -> DataFrame:
    """Source salary rank against the rank recomputed within the season."""
    paid = salaries.where(F.col("salary").isNotNull()).select("salary_id", "season", "salary", "salary_rank")
    ranked = rank_in_group(
        paid, ["season"], "salary", F.floor(F.col("salary") / F.lit(SALARY_BUCKET)), rank_col="computed"
    )
    return ranked.select(
        "salary_id",
        "season",
        "salary_rank",
        "computed",
        (F.col("salary_rank") - F.col("computed")).cast(T.IntegerType()).alias("diff"),
    )


# Primary positions a hybrid maps to.
PRIMARY_POSITIONS = ["PG", "SG", "SF", "PF", "C"]


def primary_position(position: Column) -> Column:
    """The first position that a code lists, if it is a known one."""
    first = F.trim(F.substring_index(F.upper(F.trim(position)), "-", 1))
    return F.when(first.isin(*PRIMARY_POSITIONS), first)


def position_normalize(stats: DataFrame) -> DataFrame:
    """Each distinct position value with its cleaned code, primary position and hybrid flag."""
    positions = stats.select("position").distinct()
    clean = F.upper(F.trim(F.col("position")))
    return positions.select(
        "position",
        clean.alias("clean"),
        primary_position(F.col("position")).alias("primary"),
        F.when(F.col("position").contains("-"), 1).otherwise(0).alias("hybrid"),
    )


def distinct_players_approx(stats: DataFrame, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Distinct names per season and team: a HyperLogLog estimate for large groups,
    an exact count for groups the estimate puts below ``exact_below``.

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations away. Only the small groups are counted exactly, so the
    exact pass never handles a large group.
    """
    group = ["season", "team"]
    estimate = stats.groupBy(*group).agg(F.approx_count_distinct("player_name", rsd).alias("_est"))
    small = estimate.where(F.col("_est") < 2 * exact_below).select(*group)
    exact = (
        stats.join(small, group, "left_semi")
        .groupBy(*group)
        .agg(F.count_distinct("player_name").alias("_exact"))
    )
    return estimate.join(exact, group, "left").select(
        *group, F.coalesce(F.col("_exact"), F.col("_est")).cast(T.LongType()).alias("players")
    )


# ---------------------------------------------------------------- feed validation

FEED_PER_GAME = [
    "pg_minutes_played",
    "pg_points",
    "pg_rebounds",
    "pg_assists",
    "pg_steals",
    "pg_blocks",
    "pg_turnovers",
    "pg_personal_fouls",
    "pg_field_goal_pct",
    "pg_three_point_pct",
    "pg_free_throw_pct",
    "pg_three_pointers",
    "pg_three_point_attempts",
]
FEED_SHOOTING = ["pg_field_goal_pct", "pg_three_point_pct", "pg_free_throw_pct"]


def _breaks(cond: Column) -> Column:
    """A rule is broken only when its condition is known to be false."""
    return F.coalesce(~cond, F.lit(False))


def feed_rule_failures(feed: DataFrame) -> dict[str, Column]:
    """Rule name -> column that is true when the row breaks the rule."""
    gp = F.col("games_played")
    expected = F.round(F.col("pg_points") * gp)
    gap = F.abs(F.col("total_points") - expected)
    return {
        "age_range": _breaks(F.col("age").between(16, 45)),
        "games_played_range": _breaks(gp.between(1, 82)),
        "games_started_range": _breaks((F.col("games_started") >= 0) & (F.col("games_started") <= gp)),
        "negative_per_game": F.greatest(*[_breaks(F.col(c) >= 0) for c in FEED_PER_GAME]),
        "season_format": ~is_valid_season(F.col("season")),
        "shooting_pct_range": F.greatest(*[_breaks(F.col(c).between(0, 1)) for c in FEED_SHOOTING]),
        "total_points_mismatch": _breaks((gap <= 2) | (gap <= F.lit(0.01) * expected)),
    }


def basic_feed_validation(feed: DataFrame) -> DataFrame:
    """Every feed row with ``valid`` and the sorted names of the rules it breaks."""
    rules = feed_rule_failures(feed)
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]))
    return feed.select(
        "api_player_id",
        "season",
        "team",
        "as_of_date",
        "received_at",
        F.when(F.size(failed) == 0, 1).otherwise(0).alias("valid"),
        F.array_join(failed, ",").alias("reasons"),
        *[c for c in feed.columns if c not in ("api_player_id", "season", "team", "as_of_date", "received_at")],
    )


def split_validated_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons)."""
    checked = basic_feed_validation(feed)
    return checked.where(F.col("valid") == 1), checked.where(F.col("valid") == 0)


VALIDATION_COLUMNS = ["api_player_id", "season", "team", "as_of_date", "received_at", "valid", "reasons"]


def write_validated_feed(feed: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table and the quarantine table (new folders, Parquet)."""
    clean, quarantine = split_validated_feed(feed)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


# ---------------------------------------------------------------- reconciliation


def latest_basic_snapshots(feed: DataFrame) -> DataFrame:
    """Newest snapshot per (api_player_id, season, team) by as_of_date then received_at,
    with team ``TOT`` read as ``nTM`` (n = the player's other teams that season)."""
    latest = latest_per_key(feed, ["api_player_id", "season", "team"], ["as_of_date", "received_at"])
    teams = (
        feed.where(F.col("team") != "TOT")
        .groupBy("api_player_id", "season")
        .agg(F.count_distinct("team").alias("_n_teams"))
    )
    return latest.join(teams, ["api_player_id", "season"], "left").withColumn(
        "team",
        F.when(
            F.col("team") == "TOT", F.concat(F.coalesce(F.col("_n_teams"), F.lit(0)).cast("string"), F.lit("TM"))
        ).otherwise(F.col("team")),
    ).drop("_n_teams")


#: Points per game that still count as equal.
POINTS_APART = "0.05"


def feed_vs_table_reconciliation(stats: DataFrame, feed: DataFrame) -> DataFrame:
    """Latest feed snapshots against the stats table, one status per name, season and team.

    A key may hold several rows on either side (namesakes, second stints, repeated loads). Each of them must find a
    row on the other side with as many games, and with points at most ``POINTS_APART`` away; NULL agrees with NULL.
    """
    points = F.col("pg_points").cast("decimal(18,9)").alias("points")

    def lines(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*STATS_KEY).agg(F.collect_set(F.struct(F.col("games_played").alias("games"), points)).alias(name))

    used = [*STATS_KEY, "api_player_id", "games_played", "pg_points", "as_of_date", "received_at"]
    table = stats.join(feed.select("season").distinct(), "season", "left_semi")
    both = lines(latest_basic_snapshots(feed.select(used)), "in_feed").join(lines(table, "in_table"), STATS_KEY, "full")

    def unmatched(one: str, other: str, same) -> Column:
        return F.exists(one, lambda a: ~F.exists(other, lambda b: same(a, b)))

    def same_games(a: Column, b: Column) -> Column:
        return a["games"].eqNullSafe(b["games"])

    def same_points(a: Column, b: Column) -> Column:
        near = F.coalesce(F.abs(a["points"] - b["points"]) <= F.lit(POINTS_APART).cast("decimal(3,2)"), a["points"].isNull() & b["points"].isNull())
        return same_games(a, b) & near

    status = (
        F.when(F.col("in_table").isNull(), "missing_in_table")
        .when(F.col("in_feed").isNull(), "missing_in_feed")
        .when(unmatched("in_feed", "in_table", same_games) | unmatched("in_table", "in_feed", same_games), "games_differ")
        .when(unmatched("in_feed", "in_table", same_points) | unmatched("in_table", "in_feed", same_points), "points_differ")
        .otherwise("match")
    )
    return both.select(*STATS_KEY, status.alias("status"))


# ---------------------------------------------------------------- jobs


def moved_player_total_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moved_player_total_check(tables.stats(spark, tables_dir))


def duplicate_key_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_key_report(tables.stats(spark, tables_dir), tables.salaries(spark, tables_dir))


def salary_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_rank(tables.salaries(spark, tables_dir))


def salary_rank_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_rank_check(tables.salaries(spark, tables_dir))


def position_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_normalize(tables.stats(spark, tables_dir))


def distinct_players_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_players_approx(tables.stats(spark, tables_dir))


def feed_vs_table_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_vs_table_reconciliation(tables.stats(spark, tables_dir), tables.basic_feed(spark, tables_dir))


def basic_feed_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the basic feed, write the clean and quarantine tables to a new
    run folder, and return every row's verdict read back from them."""
    run = new_run_dir(spark, "basic_feed_validation")
    write_validated_feed(tables.basic_feed(spark, tables_dir), f"{run}/clean", f"{run}/quarantine")
    written = spark.read.parquet(f"{run}/clean").unionByName(spark.read.parquet(f"{run}/quarantine"))
    return written.select(*VALIDATION_COLUMNS)
