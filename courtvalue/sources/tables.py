"""Typed readers for the warehouse tables and the raw feeds.

Each table has a fixed schema so reads never infer types and streaming
readers (which require a schema) share the same definition. Tables are
stored as Parquet, one dataset per table name under a base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEC = T.DecimalType(9, 3)

PER_GAME_COLUMNS = [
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
    "pg_effective_fg_pct",
    "pg_three_pointers",
    "pg_three_point_attempts",
]
TOTAL_COLUMNS = ["total_points", "total_rebounds", "total_assists", "total_steals", "total_blocks"]
ADVANCED_COLUMNS = [
    "adv_player_efficiency_rating",
    "adv_true_shooting_pct",
    "adv_usage_pct",
    "adv_offensive_rebound_pct",
    "adv_defensive_rebound_pct",
    "adv_total_rebound_pct",
    "adv_assist_pct",
    "adv_steal_pct",
    "adv_block_pct",
    "adv_turnover_pct",
    "adv_offensive_win_shares",
    "adv_defensive_win_shares",
    "adv_win_shares",
    "adv_win_shares_per_48",
    "adv_offensive_box_plus_minus",
    "adv_defensive_box_plus_minus",
    "adv_box_plus_minus",
    "adv_value_over_replacement",
]


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


STATS_SCHEMA = _fields(
    [
        ("stat_id", T.LongType()),
        ("player_name", T.StringType()),
        ("season", T.StringType()),
        ("team", T.StringType()),
        ("position", T.StringType()),
        ("age", T.IntegerType()),
        ("games_played", T.IntegerType()),
        ("games_started", T.IntegerType()),
        ("games_started_percentage", DEC),
        ("awards", T.StringType()),
    ]
    + [(c, DEC) for c in PER_GAME_COLUMNS]
    + [(c, T.IntegerType()) for c in TOTAL_COLUMNS]
    + [(c, DEC) for c in ADVANCED_COLUMNS]
    + [("loaded_at", T.TimestampType())]
)

SALARIES_SCHEMA = _fields(
    [
        ("salary_id", T.LongType()),
        ("player_name", T.StringType()),
        ("season", T.StringType()),
        ("salary", T.LongType()),
        ("salary_formatted", T.StringType()),
        ("salary_rank", T.IntegerType()),
        ("updated_at", T.TimestampType()),
    ]
)

BASIC_FEED_SCHEMA = _fields(
    [
        ("api_player_id", T.LongType()),
        ("player_name", T.StringType()),
        ("season", T.StringType()),
        ("team", T.StringType()),
        ("position", T.StringType()),
        ("age", T.IntegerType()),
        ("games_played", T.IntegerType()),
        ("games_started", T.IntegerType()),
    ]
    + [(c, T.DoubleType()) for c in PER_GAME_COLUMNS if c != "pg_effective_fg_pct"]
    + [(c, T.IntegerType()) for c in ("total_points", "total_rebounds", "total_assists")]
    + [
        ("as_of_date", T.TimestampType()),
        ("received_at", T.TimestampType()),
        ("batch_id", T.StringType()),
    ]
)

# The advanced feed lists its columns in the scraper's order, which differs
# from the warehouse order in where win shares per 48 sits.
ADVANCED_FEED_ORDER = [c for c in ADVANCED_COLUMNS if c != "adv_win_shares_per_48"]
ADVANCED_FEED_ORDER.insert(ADVANCED_FEED_ORDER.index("adv_box_plus_minus") + 1, "adv_win_shares_per_48")

ADVANCED_FEED_SCHEMA = _fields(
    [("player_name", T.StringType()), ("season", T.StringType()), ("team", T.StringType())]
    + [(c, T.DoubleType()) for c in ADVANCED_FEED_ORDER]
    + [("scraped_at", T.TimestampType()), ("page_path", T.StringType())]
)

SALARY_SCRAPE_SCHEMA = _fields(
    [
        ("page_url", T.StringType()),
        ("row_position", T.IntegerType()),
        ("player_name_raw", T.StringType()),
        ("team_raw", T.StringType()),
        ("season_raw", T.StringType()),
        ("salary_raw", T.StringType()),
        ("scraped_at", T.TimestampType()),
    ]
)

FRANCHISES_SCHEMA = _fields(
    [
        ("team_code", T.StringType()),
        ("franchise_id", T.LongType()),
        ("city", T.StringType()),
        ("nickname", T.StringType()),
        ("conference", T.StringType()),
        ("division", T.StringType()),
        ("first_season_year", T.IntegerType()),
        ("last_season_year", T.IntegerType()),
    ]
)

SCHEMAS = {
    "player_merged_stats": STATS_SCHEMA,
    "player_salaries": SALARIES_SCHEMA,
    "stat_feed_basic": BASIC_FEED_SCHEMA,
    "stat_feed_advanced": ADVANCED_FEED_SCHEMA,
    "salary_scrape_raw": SALARY_SCRAPE_SCHEMA,
    "franchises": FRANCHISES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "player_merged_stats")


def salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "player_salaries")


def basic_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stat_feed_basic")


def advanced_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stat_feed_advanced")


def salary_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "salary_scrape_raw")


def franchises(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "franchises")
