"""Loading raw feeds and scrapes into the warehouse tables.

Sources:

* the basic-stats feed: season-to-date snapshots per player, season and
  team, redelivered and sometimes late; season totals use team ``TOT``;
* the advanced-stats scrape: per player, season and team, rescraped with
  corrections;
* the salary scrape: listing pages as text, with free-form season, team
  and salary formats.

Every load writes into a store (see ``courtvalue.sources.versioned``) and is
seen once the caller commits it, so a failed load is never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtvalue.functions.money import format_salary, parse_salary, salary_parse_status
from courtvalue.functions.seasons import CANONICAL_SEASON, canonical_season, season_year
from courtvalue.operators.asof import asof_join
from courtvalue.operators.latest import latest_per_key, latest_with_ambiguity
from courtvalue.operators.ranking import rank_in_group
from courtvalue.plans.quality import latest_basic_snapshots
from courtvalue.session import job_dir, new_run_dir, stored
from courtvalue.sources import tables
from courtvalue.sources.tables import ADVANCED_COLUMNS, DEC, STATS_SCHEMA
from courtvalue.sources.versioned import Store

STATS_KEY = ["player_name", "season", "team"]
SALARY_BUCKET = 250_000

# Tables that the loaders write.
STATS, STATS_QUARANTINE = "player_merged_stats", "stats_quarantine"
SALARIES, SALARY_QUARANTINE = "player_salaries", "salary_quarantine"


# ---------------------------------------------------------------- salary text


def salary_text_parse(scrape: DataFrame) -> DataFrame:
    """Each scraped row's salary text as whole dollars, formatted text and a parse status."""
    salary = parse_salary(F.col("salary_raw"))
    return scrape.select(
        "page_url",
        "row_position",
        "salary_raw",
        salary.alias("salary"),
        format_salary(salary).alias("salary_formatted"),
        salary_parse_status(F.col("salary_raw"), salary).alias("parse_status"),
    )


def season_label_normalize(scrape: DataFrame) -> DataFrame:
    """Each distinct raw season text with its canonical label and start year."""
    season = canonical_season(F.col("season_raw"))
    return scrape.select("season_raw").distinct().select(
        "season_raw", season.alias("season"), season_year(season).alias("season_year")
    )


def franchise_aliases(franchises: DataFrame) -> DataFrame:
    """Every lower-case name a franchise row answers to: code, 'city nickname', nickname."""
    names = F.array(
        F.col("team_code"), F.concat_ws(" ", F.col("city"), F.col("nickname")), F.col("nickname")
    )
    return franchises.select(
        F.explode(F.array_distinct(F.transform(names, lambda n: F.lower(F.trim(n))))).alias("_alias"),
        "team_code",
        "first_season_year",
        "last_season_year",
    )


def resolve_teams(pairs: DataFrame, franchises: DataFrame) -> DataFrame:
    """Add ``team_code`` and ``status`` to rows with ``team_raw`` and ``season_raw``.

    A franchise matches when one of its names equals the trimmed text in any
    case and its season range (NULL bounds open) holds the season's start
    year. The franchise table has one row per team code (a few dozen), so it
    is broadcast.
    """
    year = season_year(canonical_season(F.col("season_raw")))
    keyed = pairs.withColumn("_alias", F.lower(F.trim(F.col("team_raw")))).withColumn("_year", year)
    in_range = (
        F.coalesce(F.col("first_season_year") <= F.col("_year"), F.col("first_season_year").isNull())
        & F.coalesce(F.col("last_season_year") >= F.col("_year"), F.col("last_season_year").isNull())
    )
    matches = (
        keyed.select("team_raw", "season_raw", "_alias", "_year")
        .distinct()
        .join(F.broadcast(franchise_aliases(franchises)), "_alias")
        .where(F.col("_year").isNotNull() & in_range)
        .groupBy("team_raw", "season_raw")
        .agg(F.count_distinct("team_code").alias("_codes"), F.min("team_code").alias("_code"))
    )
    status = F.when(F.col("_codes").isNull(), "unmatched").when(F.col("_codes") > 1, "ambiguous").otherwise("ok")
    return pairs.join(matches, ["team_raw", "season_raw"], "left").select(
        *pairs.columns,
        F.when(F.col("_codes") == 1, F.col("_code")).alias("team_code"),
        status.alias("status"),
    )


def team_name_resolve(scrape: DataFrame, franchises: DataFrame) -> DataFrame:
    """Each distinct (team_raw, season_raw) mapped to a franchise code valid that season."""
    pairs = scrape.select("team_raw", "season_raw").distinct()
    return resolve_teams(pairs, franchises)


# ---------------------------------------------------------------- salaries table


def clean_salary_scrape(scrape: DataFrame, franchises: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(salaries, quarantine) from raw scraped rows.

    Keeps the newest scrape per trimmed name and canonical season; rows whose
    season cannot be read go to the quarantine with a reason.
    """
    season = canonical_season(F.col("season_raw"))
    typed = scrape.withColumn("player_name", F.trim(F.col("player_name_raw"))).withColumn("season", season)
    quarantine = typed.where(F.col("season").isNull()).select(
        *scrape.columns, F.lit("unreadable_season").alias("reason")
    )
    readable = typed.where(F.col("season").isNotNull())
    latest = latest_per_key(
        readable,
        ["player_name", "season"],
        ["scraped_at"],
        ["team_raw", "season_raw", "salary_raw", "page_url", "row_position"],
    )
    teams = resolve_teams(latest, franchises)
    salary = parse_salary(F.col("salary_raw"))
    parsed = teams.select("player_name", "season", "team_code", salary.alias("salary"))
    ranked = rank_in_group(
        parsed, ["season"], "salary", F.floor(F.col("salary") / F.lit(SALARY_BUCKET)), rank_col="salary_rank"
    )
    salaries = ranked.select(
        "player_name",
        "season",
        "team_code",
        "salary",
        format_salary(F.col("salary")).alias("salary_formatted"),
        "salary_rank",
    )
    return salaries, quarantine


def load_salaries(scrape: DataFrame, franchises: DataFrame, store: Store) -> None:
    """Write the salaries table (a full reload) and the rows whose season can't be read."""
    salaries, quarantine = clean_salary_scrape(scrape, franchises)
    store.write(quarantine, SALARY_QUARANTINE)
    store.write(salaries, SALARIES)


# ---------------------------------------------------------------- feeds


def advanced_feed_latest(advanced: DataFrame) -> DataFrame:
    """Newest scrape per exact (player_name, season, team), flagging ties at the newest time."""
    latest = latest_with_ambiguity(advanced, STATS_KEY, "scraped_at")
    return latest.select(
        *STATS_KEY,
        "adv_win_shares",
        "adv_value_over_replacement",
        "adv_box_plus_minus",
        "adv_player_efficiency_rating",
        "scraped_at",
        "ambiguous",
    )


def _latest_advanced(advanced: DataFrame) -> DataFrame:
    return latest_per_key(advanced, STATS_KEY, ["scraped_at"])


def merge_stat_sources(basic: DataFrame, advanced: DataFrame) -> DataFrame:
    """Latest basic and advanced stats per player, season and team in one row,
    keeping rows that only one source has."""
    b = latest_basic_snapshots(basic).select(*STATS_KEY, "games_played", "pg_points", F.lit(1).alias("_b"))
    a = _latest_advanced(advanced).select(
        *STATS_KEY, "adv_win_shares", "adv_value_over_replacement", F.lit(1).alias("_a")
    )
    merged = b.join(a, STATS_KEY, "full")
    source = F.when(F.col("_b").isNotNull() & F.col("_a").isNotNull(), "both").when(
        F.col("_b").isNotNull(), "basic"
    ).otherwise("advanced")
    return merged.select(
        *STATS_KEY,
        source.alias("source"),
        "games_played",
        "pg_points",
        "adv_win_shares",
        "adv_value_over_replacement",
    )


def feed_snapshot_deltas(basic: DataFrame) -> DataFrame:
    """Change in games and points between consecutive snapshots of a stint.

    The window runs per (player id, season, team), which holds only that
    stint's few deliveries.
    """
    key = ["api_player_id", "season", "team"]
    snaps = basic.dropDuplicates([*key, "as_of_date"])
    order = Window.partitionBy(*key).orderBy("as_of_date", "received_at")
    prev_games = F.lag("games_played").over(order)
    prev_points = F.lag("total_points").over(order)
    deltas = snaps.select(
        *key,
        "as_of_date",
        (F.col("games_played") - prev_games).cast(T.IntegerType()).alias("games_delta"),
        (F.col("total_points") - prev_points).cast(T.IntegerType()).alias("points_delta"),
        F.row_number().over(order).alias("_n"),
    )
    regressed = F.coalesce((F.col("games_delta") < 0) | (F.col("points_delta") < 0), F.lit(False))
    return deltas.where(F.col("_n") > 1).select(
        *key, "as_of_date", "games_delta", "points_delta", F.when(regressed, 1).otherwise(0).alias("regressed")
    )


# Columns of the stats table that the basic feed supplies.
BASIC_STAT_COLUMNS = [
    "position",
    "age",
    "games_played",
    "games_started",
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
    "total_points",
    "total_rebounds",
    "total_assists",
]
LOAD_OUTPUT = [
    "player_name",
    "season",
    "team",
    "position",
    "age",
    "games_played",
    "games_started",
    "pg_minutes_played",
    "pg_points",
    "pg_rebounds",
    "pg_assists",
    "pg_field_goal_pct",
    "pg_three_point_pct",
    "adv_win_shares",
    "adv_value_over_replacement",
    "adv_box_plus_minus",
]


def _to_stats_types(df: DataFrame) -> DataFrame:
    """Cast to the stats table's types (decimals at three places); absent columns are NULL."""
    present = set(df.columns)
    cols = []
    for field in STATS_SCHEMA.fields:
        if field.name in ("stat_id", "loaded_at"):
            continue
        value = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _load_failures(df: DataFrame):
    pct = ["pg_field_goal_pct", "pg_three_point_pct", "pg_free_throw_pct", "pg_effective_fg_pct"]
    counts = ["games_played", "games_started", "total_points", "total_rebounds", "total_assists"]
    return {
        "bad_season": ~F.coalesce(F.col("season").rlike(CANONICAL_SEASON), F.lit(False)),
        "games_started_over_played": F.coalesce(F.col("games_started") > F.col("games_played"), F.lit(False)),
        "negative_count": F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in counts]),
        "pct_out_of_range": F.greatest(
            *[F.coalesce(~F.col(c).between(0, 1), F.lit(False)) for c in pct]
        ),
    }


def build_stats_from_feeds(basic: DataFrame, advanced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stats rows to load, quarantined rows with reasons) from the two feeds."""
    b = latest_basic_snapshots(basic).select(*STATS_KEY, *BASIC_STAT_COLUMNS)
    a = _latest_advanced(advanced).select(*STATS_KEY, *ADVANCED_COLUMNS)
    merged = _to_stats_types(b.join(a, STATS_KEY, "full"))
    rules = _load_failures(merged)
    reasons = F.array_join(
        F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(rules.items())])), ","
    )
    checked = merged.withColumn("reason", reasons)
    return checked.where(F.col("reason") == "").drop("reason"), checked.where(F.col("reason") != "")


def load_stats_from_feeds(basic: DataFrame, advanced: DataFrame, store: Store) -> None:
    """Write the feeds' seasons into the stats table, and the rows that fail a rule with their reasons.

    Seasons absent from the feeds keep their rows, so a reload replaces only the seasons it touches.
    """
    rows, quarantine = build_stats_from_feeds(basic, advanced)
    seasons = basic.select("season").union(advanced.select("season")).distinct()
    store.write(quarantine, STATS_QUARANTINE, "season", seasons)
    store.write(rows, STATS, "season", seasons)


FEED_VALUES = ["games_played", "games_started"] + [c for c in BASIC_STAT_COLUMNS if c.startswith(("pg_", "total_"))]
# Player ids whose inserted rows are numbered together.
ID_BUCKET = 10_000


def stats_upsert(stats: DataFrame, basic: DataFrame) -> DataFrame:
    """Upsert the latest feed snapshots into stats rows of the feed's seasons.

    Rows of one name, season and team pair up in order of their ids. Spare
    stats rows take the values of the key's last feed row; spare feed rows
    are inserted with position and age, under new stat_ids above all others.
    Matched rows take the feed's games, per-game and total values; the rest
    stay. ``action`` is 'inserted', 'updated' if a value changed, or
    'unchanged', so merging the same feed again changes nothing.
    """
    typed = {f.name: f.dataType for f in STATS_SCHEMA.fields}
    own = ["position", "age", *FEED_VALUES]
    snaps = latest_basic_snapshots(basic).select(
        *STATS_KEY, "api_player_id", *[F.col(c).cast(typed[c]).alias(f"_f_{c}") for c in own]
    )
    # A key is one stint, so its window holds only a few rows.
    feed = snaps.withColumn("_slot", F.row_number().over(Window.partitionBy(*STATS_KEY).orderBy("api_player_id")))
    slots = feed.groupBy(*STATS_KEY).agg(F.max("_slot").alias("_slots"))
    current = stats.join(basic.select("season").distinct(), "season", "left_semi")
    current = current.withColumn("_n", F.row_number().over(Window.partitionBy(*STATS_KEY).orderBy("stat_id")))
    current = current.join(slots, STATS_KEY, "left")
    current = current.withColumn("_slot", F.when(F.col("_slots").isNotNull(), F.least("_n", "_slots"))).drop("_n", "_slots")
    # Known and new rows, their numbers and the check for changes all come from these rows.
    joined = stored(current.join(feed, [*STATS_KEY, "_slot"], "full"), f"{new_run_dir(stats.sparkSession, 'stats-upsert')}/joined")

    known = joined.where(F.col("stat_id").isNotNull())
    in_feed = F.col("api_player_id").isNotNull()
    differs = in_feed & F.greatest(*[~F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in FEED_VALUES])
    known = known.withColumn("action", F.when(differs, "updated").otherwise("unchanged")).withColumns(
        {c: F.when(in_feed, F.col(f"_f_{c}")).otherwise(F.col(c)) for c in FEED_VALUES}
    )
    added = joined.where(F.col("stat_id").isNull()).withColumns({c: F.col(f"_f_{c}") for c in own})
    added = _numbered(added, stats).withColumn("action", F.lit("inserted")).withColumn("loaded_at", F.current_timestamp())
    columns = [*stats.columns, "action"]
    return known.select(columns).unionByName(added.select(columns))


def merge_feed(stats: DataFrame, basic: DataFrame, store: Store) -> DataFrame:
    """Upsert the feed into the stored stats table, which begins as ``stats``; returns its rows of the feed's seasons.

    ``action`` says what the last feed that changed the season did to a row. A feed that changes nothing, like one
    that was merged before, leaves the table as it is.
    """
    seasons = basic.select("season").distinct()
    if STATS not in store.tables:
        store.write(stats.withColumn("action", F.lit("unchanged")), STATS, "season")
    merged = stats_upsert(store.read(STATS).drop("action"), basic)
    if not merged.where("action <> 'unchanged'").isEmpty():
        store.write(merged, STATS, "season", seasons)
    store.commit()
    return store.read(STATS).join(seasons, "season", "left_semi")


def _numbered(added: DataFrame, stats: DataFrame) -> DataFrame:
    """``added`` with stat_ids above those of ``stats``, in order of api_player_id, numbered in ranges of player ids."""
    added = added.withColumn("_b", F.floor(F.col("api_player_id") / ID_BUCKET))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = added.groupBy("_b").agg(F.count("_b").alias("_rows"))
    starts = starts.select("_b", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    top = stats.agg(F.coalesce(F.max("stat_id"), F.lit(0)).alias("_top"))
    place = F.row_number().over(Window.partitionBy("_b").orderBy("api_player_id", "season", "team"))
    numbered = added.withColumn("_place", place).join(starts.join(F.broadcast(top)), "_b")
    return numbered.withColumn("stat_id", F.col("_top") + F.col("_before") + F.col("_place"))


def salary_observations(scrape: DataFrame) -> DataFrame:
    """Each distinct salary seen for a trimmed name and canonical season, with the time of the scrape."""
    return scrape.select(
        F.trim(F.col("player_name_raw")).alias("player_name"),
        canonical_season(F.col("season_raw")).alias("season"),
        parse_salary(F.col("salary_raw")).alias("salary"),
        F.col("scraped_at").alias("valid_from"),
    ).where(F.col("season").isNotNull()).distinct()


def salary_history(observations: DataFrame) -> DataFrame:
    """Salary versions per name and season, with validity intervals.

    Observations are ordered by time; one opens a version only when its
    salary differs from the open version's (NULL equals NULL). Windows run
    per player and season.
    """
    key = ["player_name", "season"]
    order = Window.partitionBy(*key).orderBy("valid_from", F.asc_nulls_first("salary"))
    opens = observations.withColumn("_prev", F.lag("salary").over(order)).withColumn(
        "_first", F.row_number().over(order) == 1
    )
    versions = opens.where(F.col("_first") | ~F.col("salary").eqNullSafe(F.col("_prev")))
    return versions.select(
        *key,
        "salary",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    ).withColumn("is_current", F.when(F.col("valid_to").isNull(), 1).otherwise(0))


def pay_at_feed_snapshot(basic: DataFrame, scrape: DataFrame) -> DataFrame:
    """What each player cost as far as was known when a statistics snapshot arrived.

    One row per player id, season, team and date of the statistics. Names and seasons match without outer spaces.
    """
    snaps = latest_per_key(
        basic.select("api_player_id", "season", "team", "as_of_date", "player_name", "received_at", "pg_points"),
        ["api_player_id", "season", "team", "as_of_date"],
        ["received_at"],
    )
    snaps = snaps.withColumns({"name": F.trim("player_name"), "year": F.trim("season")})
    versions = salary_history(salary_observations(scrape)).select(
        F.col("player_name").alias("name"), F.col("season").alias("year"), "valid_from", "salary"
    )
    paid = asof_join(snaps, versions, ["name", "year"], "received_at", "valid_from").withColumn("salary", F.col("found.salary"))
    cost = F.when((F.col("pg_points") > 0) & (F.col("salary") > 0), F.col("pg_points") * F.lit(1e6) / F.col("salary"))
    return paid.select(
        "api_player_id", "season", "team", "as_of_date", "player_name", "received_at", "salary",
        F.col("found.valid_from").alias("known_since"), cost.alias("points_per_million"),
    )


def merge_salary_history(scrape: DataFrame, root: str) -> DataFrame:
    """Merge new scrapes into the history under ``root`` and return it.

    All observations are kept beside the versions, so a scrape that arrives
    late gives the same history as one that came in time.
    """
    store = Store(scrape.sparkSession, root)
    seen = salary_observations(scrape)
    if "observations" in store.tables:
        seen = seen.union(store.read("observations").select(seen.columns)).distinct()
    store.write(seen, "observations")
    store.write(salary_history(store.read("observations")), "history")
    store.commit()
    return store.read("history")


def snapshot_relational_tables(
    spark: SparkSession,
    url: str,
    table_names: list[str],
    id_columns: dict[str, str],
    out_root: str,
    partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> Store:
    """Copy tables from a JDBC source into a store under ``out_root``, reading each in parallel ranges.

    Each table is read as ``partitions`` range queries on its numeric id
    column between the column's minimum and maximum, so executors pull
    slices concurrently instead of one connection reading everything.
    """
    props = dict(properties or {})
    store = Store(spark, out_root)
    for name in table_names:
        column = id_columns[name]
        bounds = (
            spark.read.format("jdbc")
            .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}", **props)
            .load()
            .first()
        )
        lo, hi = bounds[0], bounds[1]
        reader = spark.read.format("jdbc").options(url=url, dbtable=name, **props)
        if lo is not None:
            reader = reader.options(
                partitionColumn=column, lowerBound=str(lo), upperBound=str(hi + 1), numPartitions=str(partitions)
            )
        store.write(reader.load(), name)
    store.commit()
    return store


# ---------------------------------------------------------------- jobs


def salary_text_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_text_parse(tables.salary_scrape(spark, tables_dir))


def season_label_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_label_normalize(tables.salary_scrape(spark, tables_dir))


def team_name_resolve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_name_resolve(tables.salary_scrape(spark, tables_dir), tables.franchises(spark, tables_dir))


def advanced_feed_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advanced_feed_latest(tables.advanced_feed(spark, tables_dir))


def merge_stat_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_stat_sources(tables.basic_feed(spark, tables_dir), tables.advanced_feed(spark, tables_dir))


def feed_snapshot_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_snapshot_deltas(tables.basic_feed(spark, tables_dir))


def salary_scrape_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the salary scrape into the salaries table and return it as read back."""
    store = Store(spark, job_dir(spark, "salary_scrape_load", tables_dir))
    load_salaries(tables.salary_scrape(spark, tables_dir), tables.franchises(spark, tables_dir), store)
    store.commit()
    return store.read(SALARIES).select("player_name", "season", "team_code", "salary", "salary_formatted", "salary_rank")


def stats_feed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both feeds into the stats table and return the loaded rows."""
    store = Store(spark, job_dir(spark, "stats_feed_load", tables_dir))
    load_stats_from_feeds(tables.basic_feed(spark, tables_dir), tables.advanced_feed(spark, tables_dir), store)
    store.commit()
    return store.read(STATS).select(
        *[F.col(c).cast(T.DoubleType()).alias(c) if c.startswith(("pg_", "adv_")) else F.col(c) for c in LOAD_OUTPUT]
    )


def stats_upsert_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the basic feed into the stored stats table and return its rows of the feed's seasons."""
    store = Store(spark, job_dir(spark, "stats_upsert_merge", tables_dir))
    merged = merge_feed(tables.stats(spark, tables_dir), tables.basic_feed(spark, tables_dir), store)
    return merged.select(
        *STATS_KEY, "action", "games_played", F.col("pg_points").cast(T.DoubleType()).alias("pg_points"), "total_points"
    )


def pay_at_feed_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay_at_feed_snapshot(tables.basic_feed(spark, tables_dir), tables.salary_scrape(spark, tables_dir))


def salary_history_scd2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the scrape into the stored salary history and return it."""
    root = job_dir(spark, "salary_history_scd2", tables_dir)
    return merge_salary_history(tables.salary_scrape(spark, tables_dir), root).select(
        "player_name", "season", "salary", "valid_from", "valid_to", "is_current"
    )
