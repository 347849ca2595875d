"""Player, team and league reports over stats and salaries.

Player-level reports use one row per player and season (the season-total
row of a player who moved, else the row with most games) with that
player's highest salary of the season. Team reports use real-team rows
only, unless they say otherwise. Names, seasons, teams and positions are
compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtvalue.functions import labels
from courtvalue.functions.numeric import guarded_ratio, mean, ratio, round_half_away
from courtvalue.functions.seasons import canonical_season, season_year
from courtvalue.operators.grain import (
    PLAYER_KEY,
    is_total_team,
    player_rows,
    player_rows_with_salary,
    preference,
    team_rows,
)
from courtvalue.operators.joins import attach_salary
from courtvalue.operators.ranking import exact_median, rank_in_group, value_positions
from courtvalue.sources import tables

MILLION = 10**6
SALARY_BUCKET = 250_000  # dollars per bucket when ordering salaries within a season
VORP = "adv_value_over_replacement"
WS = "adv_win_shares"


def salary_bucket(col: str = "salary") -> Column:
    return F.floor(F.col(col) / F.lit(SALARY_BUCKET))


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("_year", season_year(F.col("season")))


# ---------------------------------------------------------------- coverage


def salary_coverage(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Share of players with a known salary, per season and (season NULL) overall."""
    players = stats.select(*PLAYER_KEY).distinct()
    paid = salaries.where(F.col("salary").isNotNull()).select(*PLAYER_KEY).distinct()
    marked = players.join(paid.withColumn("_paid", F.lit(1)), PLAYER_KEY, "left")
    rolled = marked.rollup("season").agg(
        F.count(F.lit(1)).alias("players"), F.count("_paid").alias("salaried")
    )
    return rolled.select(
        "season",
        "players",
        "salaried",
        ratio(F.col("salaried") * 100, F.col("players"), 2).alias("pct"),
    )


def missing_salaries(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Player seasons with stats but no salary row, with games and minutes played."""
    unmatched = stats.join(salaries.select(*PLAYER_KEY), PLAYER_KEY, "left_anti")
    real = ~is_total_team(F.col("team"))
    return unmatched.groupBy(*PLAYER_KEY).agg(
        F.sum(F.when(real, F.col("games_played"))).cast(T.LongType()).alias("games"),
        round_half_away(F.sum(F.when(real, F.col("pg_minutes_played") * F.col("games_played"))), 1).alias(
            "minutes"
        ),
    )


# ---------------------------------------------------------------- teams


def team_payroll(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Roster size and payroll by season and real team."""
    rows = attach_salary(team_rows(stats), salaries)
    return rows.groupBy("season", "team").agg(
        F.count_distinct("player_name").alias("roster_count"),
        F.sum("salary").alias("total_payroll"),
        mean("salary", 0).alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )


def salary_cap_space(stats: DataFrame, salaries: DataFrame, cap: int = 140_000_000) -> DataFrame:
    """Each real team's payroll against a salary cap in dollars, with the room left or the overage."""
    payroll = F.col("total_payroll")
    return team_payroll(stats, salaries).select(
        "season",
        "team",
        payroll.alias("payroll"),
        F.lit(cap).cast("long").alias("cap"),
        F.when(payroll.isNotNull(), F.greatest(cap - payroll, F.lit(0))).alias("room"),
        F.when(payroll.isNotNull(), F.greatest(payroll - cap, F.lit(0))).alias("overage"),
    )


def team_performance_view(stats: DataFrame) -> DataFrame:
    """Team production by season and team as written, totals included, no salary."""
    return stats.groupBy("season", "team").agg(
        F.count_distinct("player_name").alias("roster_count"),
        mean("pg_points", 2).alias("avg_ppg"),
        mean("adv_player_efficiency_rating", 2).alias("avg_per"),
        round_half_away(F.sum(WS), 2).alias("total_ws"),
        round_half_away(F.sum(VORP), 2).alias("total_vorp"),
        F.sum("total_points").cast(T.LongType()).alias("total_points"),
    )


def _team_figures(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    rows = attach_salary(team_rows(stats), salaries, fields=["salary"])
    return rows.groupBy("season", "team").agg(
        F.sum("salary").alias("payroll"), F.sum(WS).alias("_ws")
    )


def team_payroll_comparison(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Real teams ranked within each season by payroll, win shares and cost per win share.

    Ranking windows run over team figures (a fixed number of teams per
    season), not over player rows.
    """
    figures = _team_figures(stats, salaries).withColumn(
        "cost_per_ws", F.when(F.col("_ws") > 0, ratio(F.col("payroll"), F.col("_ws"), 0))
    )
    season = Window.partitionBy("season")
    return figures.select(
        "season",
        "team",
        "payroll",
        F.col("_ws").cast(T.DoubleType()).alias("ws"),
        "cost_per_ws",
        F.rank().over(season.orderBy(F.desc_nulls_last("payroll"))).cast(T.IntegerType()).alias("payroll_rank"),
        F.rank().over(season.orderBy(F.desc_nulls_last("_ws"))).cast(T.IntegerType()).alias("ws_rank"),
        F.rank().over(season.orderBy(F.asc_nulls_last("cost_per_ws"))).cast(T.IntegerType()).alias("cost_rank"),
    )


def payroll_efficiency_frontier(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Teams that no team of the same season beats on both payroll and win shares.

    A team is beaten when another has payroll <= and win shares >= with one
    of them strict. Rather than comparing all pairs of teams, teams are
    ordered by payroll: a team is beaten exactly when some team with a
    strictly lower payroll has at least its win shares, or a team with the
    same payroll has more. Teams with an unknown payroll or win shares
    cannot be compared and stay on the frontier.
    """
    figures = _team_figures(stats, salaries)
    known = F.col("payroll").isNotNull() & F.col("_ws").isNotNull()
    levels = (
        figures.where(known)
        .groupBy("season", "payroll")
        .agg(F.max("_ws").alias("_level_best"))
        .withColumn(
            "_best_below",
            F.max("_level_best").over(
                Window.partitionBy("season").orderBy("payroll").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    joined = figures.join(levels, ["season", "payroll"], "left")
    beaten = known & (
        (F.coalesce(F.col("_best_below") >= F.col("_ws"), F.lit(False)))
        | (F.col("_level_best") > F.col("_ws"))
    )
    return joined.select(
        "season",
        "team",
        "payroll",
        F.col("_ws").cast(T.DoubleType()).alias("ws"),
        F.when(beaten, 0).otherwise(1).alias("on_frontier"),
    )


def salary_gini(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Gini coefficient of salaries per season and real team.

    Uses the sorted form sum_i (2i - n - 1) x_(i) / (n * sum x), which
    equals the mean absolute difference over all ordered pairs divided by
    twice the mean, without forming the pairs. Equal salaries count as one
    value, whose n rows from place r on have places that add up to
    n * (2r + n - 1) / 2.
    """
    rows = attach_salary(team_rows(stats), salaries, fields=["salary"])
    teams = rows.select("season", "team").distinct()
    values = value_positions(rows, ["season", "team"], "salary", salary_bucket(), descending=False)
    held = F.col("salary").cast(T.DecimalType(38, 0)) * F.col("_n")
    sums = values.groupBy("season", "team").agg(
        F.sum("_n").alias("n"),
        F.sum(held).alias("_total"),
        F.sum(held * (2 * F.col("_rank") + F.col("_n") - 1)).alias("_weighted"),
    )
    gini_num = F.col("_weighted") - (F.col("n") + 1) * F.col("_total")
    gini = F.when(F.col("_total") != 0, ratio(gini_num, F.col("n") * F.col("_total"), 4, scale=0))
    return teams.join(sums, ["season", "team"], "left").select(
        "season",
        "team",
        F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("n"),
        gini.alias("gini"),
    )


def salary_team_share(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each salaried real-team row's share of its team payroll, in percent.

    The payroll is a grouped sum joined back, so no window gathers a team.
    """
    rows = attach_salary(
        team_rows(stats).select("stat_id", "player_name", "season", "team"),
        salaries,
        fields=["salary_id", "salary"],
    ).where(F.col("salary").isNotNull())
    payroll = rows.groupBy("team", "season").agg(F.sum("salary").alias("_payroll"))
    return rows.join(payroll, ["team", "season"]).select(
        "stat_id",
        "salary_id",
        "team",
        "season",
        "player_name",
        "salary",
        ratio(F.col("salary") * 100, F.col("_payroll"), 2).alias("share"),
    )


def team_roster_churn(stats: DataFrame) -> DataFrame:
    """Players kept, added and lost by each real team against its previous season year."""
    roster = _with_year(team_rows(stats)).select("team", "season", "_year", "player_name").distinct()
    previous = roster.select(
        F.col("team").alias("_pt"), F.col("_year").alias("_py"), F.col("player_name").alias("_pn")
    ).distinct()
    prev_size = previous.groupBy("_pt", "_py").agg(F.count(F.lit(1)).alias("_prev_roster"))
    kept = roster.join(
        previous,
        (F.col("team") == F.col("_pt")) & (F.col("_year") == F.col("_py") + 1) & (F.col("player_name") == F.col("_pn")),
        "left",
    )
    counts = kept.groupBy("team", "season", "_year").agg(
        F.count(F.lit(1)).alias("roster"),
        F.count("_pn").alias("kept"),
    )
    joined = counts.join(
        prev_size, (F.col("team") == F.col("_pt")) & (F.col("_year") == F.col("_py") + 1), "left"
    )
    return joined.select(
        "team",
        "season",
        "roster",
        "kept",
        (F.col("roster") - F.col("kept")).alias("added"),
        (F.col("_prev_roster") - F.col("kept")).alias("lost"),
    )


# ---------------------------------------------------------------- players


def season_grain(stats: DataFrame) -> DataFrame:
    """One row per exact player name and season, preferring the season-total
    row, with the number of real teams the player had that season."""
    rows = player_rows(stats, with_teams_count=True)
    return rows.select("stat_id", "player_name", "season", "team", "games_played", "teams_count")


def player_complete_view(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Every stats row with every salary row of its name and season, and four cost metrics."""
    rows = attach_salary(stats, salaries, fields=["salary"])
    salary = F.col("salary")
    return rows.select(
        "stat_id",
        "player_name",
        "season",
        "team",
        "salary",
        guarded_ratio(F.col("pg_points") * F.lit(MILLION), salary, 2).alias("points_per_million"),
        guarded_ratio(salary, F.col(WS), 0).alias("salary_per_ws"),
        guarded_ratio(salary, F.col(VORP), 0).alias("salary_per_vorp"),
        guarded_ratio(F.col(VORP) * F.lit(10**8), salary, 2).alias("value_score"),
    )


def traded_players(stats: DataFrame) -> DataFrame:
    """Player seasons on more than one real team, with the sorted team list."""
    real = ~is_total_team(F.col("team"))
    grouped = stats.groupBy(*PLAYER_KEY).agg(
        F.array_sort(F.collect_set(F.when(real, F.col("team")))).alias("_teams"),
        F.sum(F.when(real, F.col("games_played"))).alias("_games"),
        F.max(F.when(~real, 1).otherwise(0)).alias("has_total"),
    )
    return grouped.where(F.size("_teams") > 1).select(
        *PLAYER_KEY,
        F.array_join("_teams", ",").alias("teams"),
        F.size("_teams").cast(T.IntegerType()).alias("n_teams"),
        F.col("_games").cast(T.IntegerType()).alias("games"),
        F.col("has_total").cast(T.IntegerType()).alias("has_total"),
    )


def player_team_history(stats: DataFrame) -> DataFrame:
    """Each player's path through real teams as 'season:team' entries in order.

    Entries are the distinct (season, team) stints, so one player's list is
    bounded by seasons times teams however many rows the name has.
    """
    stints = team_rows(stats).select("player_name", "season", "team").distinct()
    grouped = stints.groupBy("player_name").agg(
        F.array_sort(F.collect_list(F.struct("season", "team"))).alias("_path"),
        F.count_distinct("team").alias("n_teams"),
    )
    path = F.col("_path")
    moves = F.when(
        F.size(path) > 1,
        F.size(
            F.filter(
                F.sequence(F.lit(1), F.size(path) - 1),
                lambda i: F.get(path, i)["team"] != F.get(path, i - 1)["team"],
            )
        ),
    ).otherwise(0)
    return grouped.select(
        "player_name",
        F.array_join(F.transform("_path", lambda s: F.concat_ws(":", s["season"], s["team"])), ";").alias("path"),
        "n_teams",
        moves.cast(T.LongType()).alias("n_moves"),
    )


def player_career_summary(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Career totals per exact player name over player seasons."""
    rows = player_rows_with_salary(stats, salaries)
    grouped = rows.groupBy("player_name").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("games_played").cast(T.LongType()).alias("games"),
        F.sum("salary").alias("earned"),
        F.sum(WS).alias("_ws"),
        F.sum(VORP).alias("_vorp"),
    )
    return grouped.select(
        "player_name",
        "first_season",
        "last_season",
        "seasons",
        "games",
        "earned",
        F.when(F.col("_ws") > 0, ratio(F.col("earned"), F.col("_ws"), 0)).alias("cost_per_ws"),
        round_half_away(F.col("_ws"), 2).alias("ws"),
        round_half_away(F.col("_vorp"), 2).alias("vorp"),
    )


def contract_value_over_time(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Pay added up over a player's seasons against the win shares and VORP it bought.

    Seasons count under their canonical label. Names without any stats row are left out; paid seasons without play
    count. The running sums go over one player's seasons.
    """
    one_label = F.coalesce(canonical_season(F.col("season")), F.col("season"))
    played = player_rows(stats.withColumn("season", one_label)).select(*PLAYER_KEY, WS, VORP)
    paid = salaries.withColumn("season", one_label).groupBy(*PLAYER_KEY).agg(F.max("salary").alias("salary"))
    paid = paid.join(stats.select("player_name").distinct(), "player_name", "left_semi")
    so_far = Window.partitionBy("player_name").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.coalesce(F.sum(v).over(so_far), F.lit(0)) for c, v in {"cum_salary": "salary", "_ws": WS, "_vorp": VORP}.items()}
    rows = played.join(paid, PLAYER_KEY, "full").withColumns(sums)
    return rows.select(
        *PLAYER_KEY,
        "salary",
        "cum_salary",
        round_half_away("_ws", 2).alias("cum_ws"),
        round_half_away("_vorp", 2).alias("cum_vorp"),
        guarded_ratio("cum_salary", "_ws", 0).alias("salary_per_ws"),
        guarded_ratio("cum_salary", "_vorp", 0).alias("salary_per_vorp"),
    )


def age_curve(stats: DataFrame) -> DataFrame:
    """Mean production by age over player seasons."""
    return (
        player_rows(stats)
        .where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("players"),
            mean("pg_points", 3).alias("avg_ppg"),
            mean(VORP, 3).alias("avg_vorp"),
            mean(WS, 3).alias("avg_ws"),
        )
    )


def award_counts(stats: DataFrame) -> DataFrame:
    """Rows and distinct players per season and award code (text before any '-')."""
    codes = F.array_distinct(
        F.transform(F.split(F.col("awards"), ","), lambda a: F.upper(F.substring_index(F.trim(a), "-", 1)))
    )
    exploded = stats.where(F.col("awards").isNotNull()).select(
        "season", "player_name", F.explode(codes).alias("award")
    )
    return (
        exploded.where(F.col("award") != "")
        .groupBy("season", "award")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("player_name").alias("players"))
    )


def player_percentile_ranks(stats: DataFrame, min_games: int = 20) -> DataFrame:
    """Percentile of points, win shares and VORP among the season's player rows.

    pct = (rank - 1) / (n - 1) with ascending ranks that share the lowest
    rank on ties, 0 when n is 1; ranks are computed by the bucketed ranking.
    """
    rows = player_rows(stats).where(F.col("games_played") >= min_games).select(
        *PLAYER_KEY, "pg_points", WS, VORP
    )
    names = {"pg_points": "points_pct", WS: "ws_pct", VORP: "vorp_pct"}
    values = rows.unpivot(PLAYER_KEY, list(names), "_metric", "_value")
    ranked = rank_in_group(
        values, ["season", "_metric"], "_value", F.floor("_value"), descending=False, rank_col="_rank", count_col="_of"
    )
    pct = F.when(F.col("_of") == 1, 0.0).otherwise((F.col("_rank") - 1).cast("double") / (F.col("_of") - 1))
    return ranked.groupBy(*PLAYER_KEY).agg(
        *[F.max(F.when(F.col("_metric") == metric, pct)).alias(name) for metric, name in names.items()]
    )


def value_zscore(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Value score standardized within season and position (population deviation)."""
    rows = player_rows_with_salary(stats, salaries).where((F.col("salary") > 0) & (F.col(VORP) > 0))
    scored = rows.select(
        *PLAYER_KEY,
        "position",
        (F.col(VORP).cast(T.DoubleType()) * F.lit(1e8) / F.col("salary")).alias("value_score"),
    )
    moments = (
        scored.where(F.col("position").isNotNull())
        .groupBy("season", "position")
        .agg(F.avg("value_score").alias("_mean"), F.stddev_pop("value_score").alias("_sd"))
    )
    joined = scored.join(moments, ["season", "position"], "left")
    return joined.select(
        *PLAYER_KEY,
        "position",
        "value_score",
        F.when(F.col("_sd") > 0, (F.col("value_score") - F.col("_mean")) / F.col("_sd")).alias("z"),
    )


def rookie_class(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Newcomers per season: players whose name has no earlier season year.

    The table's first season year has no earlier seasons to check, so it
    reports no rookies.
    """
    rows = _with_year(player_rows_with_salary(stats, salaries)).where(F.col("_year").isNotNull())
    first = rows.groupBy("player_name").agg(F.min("_year").alias("_first"))
    # The opening year is a single-row aggregate, so broadcasting it is safe.
    opening = rows.groupBy(F.lit(1).alias("_k")).agg(F.min("_year").alias("_opening"))
    rookies = (
        rows.join(first, "player_name")
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(opening), "_k")
        .where((F.col("_year") == F.col("_first")) & (F.col("_year") > F.col("_opening")))
    )
    return rookies.groupBy("season").agg(
        F.count(F.lit(1)).alias("rookies"),
        mean("salary", 0).alias("avg_salary"),
        mean(VORP, 2).alias("avg_vorp"),
    )


def sustained_improvers(stats: DataFrame) -> DataFrame:
    """Names whose VORP rose strictly across three consecutive season years.

    A season can be written in two ways; of a name's player rows in one season
    year, the one that ``player_rows`` would prefer counts.
    """
    rows = _with_year(player_rows(stats)).groupBy("player_name", "_year")
    rows = rows.agg(F.max_by(F.struct("season", VORP), preference()).alias("_r")).select("player_name", "_year", "_r.*")
    steps = [
        rows.select(
            F.col("player_name").alias(f"_n{k}"),
            F.col("_year").alias(f"_y{k}"),
            F.col("season").alias(f"_s{k}"),
            F.col(VORP).cast(T.DoubleType()).alias(f"vorp_{k}"),
        )
        for k in (1, 2, 3)
    ]
    one, two, three = steps
    chain = (
        three.join(two, (F.col("_n2") == F.col("_n3")) & (F.col("_y2") == F.col("_y3") - 1))
        .join(one, (F.col("_n1") == F.col("_n3")) & (F.col("_y1") == F.col("_y3") - 2))
        .where((F.col("vorp_1") < F.col("vorp_2")) & (F.col("vorp_2") < F.col("vorp_3")))
    )
    return chain.select(
        F.col("_n3").alias("player_name"), F.col("_s3").alias("season"), "vorp_1", "vorp_2", "vorp_3"
    )


# ---------------------------------------------------------------- league


def league_overview(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Counts, payroll and means for every combination of season, position and
    salary tier, with subtotals (NULL means 'all'; grouping_level tells a
    subtotal from a NULL position)."""
    rows = player_rows_with_salary(stats, salaries).withColumn(
        "salary_tier", labels.salary_tier(F.col("salary_rank"))
    )
    return rows.cube("season", "position", "salary_tier").agg(
        F.grouping_id().cast(T.IntegerType()).alias("grouping_level"),
        F.count(F.lit(1)).alias("players"),
        F.sum("salary").alias("payroll"),
        mean("pg_points", 2).alias("avg_ppg"),
        mean(VORP, 2).alias("avg_vorp"),
    )


def salary_distribution(stats: DataFrame, salaries: DataFrame, band: int = 5_000_000) -> DataFrame:
    """Players and payroll share per season and salary band of ``band`` dollars."""
    rows = player_rows_with_salary(stats, salaries).where(F.col("salary").isNotNull())
    bands = rows.groupBy(
        "season", (F.floor(F.col("salary") / F.lit(band)) * F.lit(band)).cast(T.LongType()).alias("band_start")
    ).agg(F.count(F.lit(1)).alias("players"), F.sum("salary").alias("payroll"))
    season_total = F.sum("payroll").over(Window.partitionBy("season"))
    return bands.select(
        "season",
        "band_start",
        "players",
        "payroll",
        ratio(F.col("payroll") * 100, season_total, 2).alias("payroll_share"),
    )


# Salary bands for value for money: (label, lower edge in dollars), lower edge included.
SALARY_BANDS = [("<5M", 0), ("5-12M", 5_000_000), ("12-18M", 12_000_000), ("18-25M", 18_000_000), ("25M+", 25_000_000)]


def _salary_band(salary: Column) -> Column:
    expr = None
    for label, lower in reversed(SALARY_BANDS):
        expr = F.when(salary >= lower, label) if expr is None else expr.when(salary >= lower, label)
    return expr.otherwise(SALARY_BANDS[0][0])


def salary_band_value(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Players, total VORP and VORP per million dollars by season and salary band."""
    rows = player_rows_with_salary(stats, salaries).where(F.col("salary") > 0)
    grouped = rows.groupBy("season", _salary_band(F.col("salary")).alias("band")).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(VORP).alias("_vorp"),
        F.sum("salary").alias("_payroll"),
    )
    return grouped.select(
        "season",
        "band",
        "players",
        F.col("_vorp").cast(T.DoubleType()).alias("vorp_total"),
        ratio(F.col("_vorp") * F.lit(MILLION), F.col("_payroll"), 3).alias("vorp_per_million"),
    )


def position_value_trend(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Total VORP per million dollars by position and season, and its change
    from the same position's previous season year."""
    rows = player_rows_with_salary(stats, salaries).where(
        (F.col("salary") > 0) & F.col("position").isNotNull()
    )
    grouped = _with_year(
        rows.groupBy("position", "season").agg(
            ratio(F.sum(VORP) * F.lit(MILLION), F.sum("salary"), 3).alias("vorp_per_million")
        )
    )
    # One previous value per position and year; a canonical label wins over a variant.
    previous = grouped.groupBy(F.col("position").alias("_pp"), F.col("_year").alias("_py")).agg(
        F.max_by(
            "vorp_per_million",
            F.struct(F.col("season").rlike(r"^[0-9]{4}-[0-9]{2}$"), F.col("season")),
        ).alias("_prev_value")
    )
    joined = grouped.join(
        previous,
        (F.col("position") == F.col("_pp")) & (F.col("_year") == F.col("_py") + 1),
        "left",
    )
    return joined.select(
        "position",
        "season",
        "vorp_per_million",
        (F.col("vorp_per_million") - F.col("_prev_value")).alias("change"),
    )


def salary_performance_fit(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Least-squares fit of points, win shares and VORP on salary (millions) per season."""
    rows = player_rows_with_salary(stats, salaries).where(F.col("salary").isNotNull())
    x = (F.col("salary") / F.lit(1e6)).cast(T.DoubleType())
    long_form = rows.select(
        "season",
        x.alias("x"),
        F.explode(
            F.array(
                F.struct(F.lit("points").alias("metric"), F.col("pg_points").cast("double").alias("y")),
                F.struct(F.lit("ws").alias("metric"), F.col(WS).cast("double").alias("y")),
                F.struct(F.lit("vorp").alias("metric"), F.col(VORP).cast("double").alias("y")),
            )
        ).alias("m"),
    ).select("season", "x", "m.metric", "m.y").where(F.col("y").isNotNull())
    fit = long_form.groupBy("season", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    return fit.select(
        "season",
        "metric",
        "n",
        r.alias("r"),
        (r * r).alias("r2"),
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def league_salary_growth(salaries: DataFrame) -> DataFrame:
    """League pay per season: rows, total, exact median and growth over the previous season year."""
    paid = salaries.where(F.col("salary").isNotNull())
    totals = paid.groupBy("season").agg(F.count(F.lit(1)).alias("players"), F.sum("salary").alias("total"))
    medians = exact_median(paid, ["season"], "salary", salary_bucket())
    seasons = _with_year(totals.join(medians.select("season", "median"), "season"))
    previous = seasons.select(F.col("_year").alias("_prev_year"), F.col("total").alias("_prev_total"))
    joined = seasons.join(previous, F.col("_year") == F.col("_prev_year") + 1, "left")
    return joined.select(
        "season",
        "players",
        "total",
        round_half_away(F.col("median"), 0).alias("median"),
        ratio((F.col("total") - F.col("_prev_total")) * 100, F.col("_prev_total"), 2).alias("growth_pct"),
    )


def median_salary_by_scoring_tier(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Exact median of the highest salary per season and scoring tier."""
    rows = player_rows_with_salary(stats, salaries).where(F.col("salary").isNotNull()).withColumn(
        "scoring_tier", labels.scoring_tier(F.col("pg_points"))
    )
    med = exact_median(rows, ["season", "scoring_tier"], "salary", salary_bucket())
    return med.select(
        "season",
        "scoring_tier",
        F.col("count").cast(T.LongType()).alias("players"),
        round_half_away(F.col("median"), 0).alias("median_salary"),
    )


def salary_outliers(stats: DataFrame, salaries: DataFrame, cutoff: int = 3) -> DataFrame:
    """Players paid more than ``cutoff`` median absolute deviations from the
    median salary of their season and position."""
    rows = player_rows_with_salary(stats, salaries).where(
        (F.col("salary") > 0) & F.col("position").isNotNull()
    )
    group = ["season", "position"]
    centre = exact_median(rows, group, "salary", salary_bucket()).select(*group, F.col("median").alias("_m"))
    with_dev = rows.join(centre, group).withColumn(
        "_dev", F.abs(F.col("salary").cast(T.DecimalType(38, 4)) - F.col("_m"))
    )
    spread = exact_median(with_dev, group, "_dev", F.floor(F.col("_dev") / F.lit(SALARY_BUCKET))).select(
        *group, F.col("median").alias("_a")
    )
    flagged = with_dev.join(spread, group).where(
        (F.col("_a") > 0) & (F.col("_dev") > F.lit(cutoff) * F.col("_a"))
    )
    return flagged.select(
        *PLAYER_KEY,
        "position",
        F.when(F.col("salary") > F.col("_m"), "high").otherwise("low").alias("direction"),
        "salary",
        ratio(F.col("salary") - F.col("_m"), F.col("_a"), 2, scale=4).alias("score"),
    )


# ---------------------------------------------------------------- front office


def _value_rows(stats: DataFrame, salaries: DataFrame, min_games: int = 20) -> DataFrame:
    rows = player_rows_with_salary(stats, salaries).where(
        (F.col("games_played") >= min_games) & F.col("salary").isNotNull()
    )
    return _with_year(rows).withColumn(
        "value_category", labels.value_category(F.col("salary_rank"), F.col(VORP))
    )


def trade_targets(stats: DataFrame, salaries: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` players per season for each action: trade away, sign, pursue, watch.

    Top-k per (season, action) is a ranked window with a limit, which Spark
    plans as a per-partition group limit before the shuffle.
    """
    rows = _value_rows(stats, salaries)
    prior = _with_year(player_rows(stats)).select(
        F.col("player_name").alias("_pn"), F.col("_year").alias("_py"), F.col(VORP).alias("_pv")
    )
    rose = (
        rows.join(prior, (F.col("player_name") == F.col("_pn")) & (F.col("_year") == F.col("_py") + 1), "left")
        .groupBy(*PLAYER_KEY)
        .agg(F.max(F.when(F.col(VORP) - F.col("_pv") > 1, 1).otherwise(0)).alias("_rose"))
    )
    cat = F.col("value_category")
    action = (
        F.when(cat == labels.STAR_OVERPAID, "trade_away")
        .when(cat.isin("Hidden Gem", "Good Value"), "sign")
        .when(cat == "Star - Excellent Value", "pursue")
        .when(F.col("_rose") == 1, "watch")
    )
    scored = rows.join(rose, PLAYER_KEY).select(
        "season",
        action.alias("action"),
        "player_name",
        "salary",
        F.when(F.col("salary") != 0, F.col(VORP).cast("double") * 1e8 / F.col("salary")).alias("value_score"),
    ).where(F.col("action").isNotNull())
    order = Window.partitionBy("season", "action").orderBy(
        F.when(F.col("action") == "trade_away", F.col("salary")).desc_nulls_last(),
        F.when(F.col("action") != "trade_away", F.col("value_score")).desc_nulls_last(),
        F.col("player_name"),
    )
    return scored.withColumn("rn", F.row_number().over(order).cast(T.IntegerType())).where(F.col("rn") <= k)


def value_category_transitions(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """How many names move from one value category to another between consecutive season years."""
    rows = _value_rows(stats, salaries).select("player_name", "season", "_year", "value_category")
    before = rows.select(
        F.col("player_name").alias("_pn"), F.col("_year").alias("_py"), F.col("value_category").alias("from_category")
    )
    pairs = rows.join(before, (F.col("player_name") == F.col("_pn")) & (F.col("_year") == F.col("_py") + 1))
    return pairs.groupBy("season", "from_category", F.col("value_category").alias("to_category")).agg(
        F.count_distinct("player_name").alias("players")
    )


#: Players with the same rosters that are paired as one row.
SAME_PATH = 500


def frequent_teammates(stats: DataFrame, min_seasons: int = 3) -> DataFrame:
    """Pairs of names that shared a real team in at least ``min_seasons`` seasons.

    Each player's row holds all the player's rosters, so a pair is decided where its first common roster
    joins it, and pairs are never shuffled or counted. Players with the same rosters are compared once.
    """
    roster = team_rows(stats).select("season", "team", "player_name").dropna().distinct()
    # One row per roster: numbers in order of the seasons, with the season's own number in the upper half.
    order = Window.orderBy("season", "team")
    season_no = F.shiftleft(F.dense_rank().over(Window.orderBy("season")).cast("long"), 32)
    places = roster.select("season", "team").distinct().withColumn("place", season_no + F.row_number().over(order))

    def seasons(found: Column) -> Column:
        return F.size(F.array_distinct(F.transform(found, lambda p: F.shiftright(p, 32))))

    players = roster.join(places, ["season", "team"]).groupBy("player_name").agg(F.sort_array(F.collect_list("place")).alias("path"))
    players = players.where(seasons(F.col("path")) >= min_seasons)
    part = F.pmod(F.xxhash64("player_name"), F.ceil(F.col("n") / SAME_PATH))
    sizes = players.groupBy("path").agg(F.count("player_name").alias("n"))
    groups = players.join(sizes, "path").groupBy("path", part.alias("part")).agg(F.sort_array(F.collect_list("player_name")).alias("names"))
    # The first common roster has enough others behind it in both paths.
    first = F.explode(F.slice("path", 1, F.size("path") - (min_seasons - 1)))
    # Few rows make many pairs, so they keep their partitions however small these are.
    parts = int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = groups.select(first.alias("place"), "path", "names").repartition(parts, "place")
    common = F.array_intersect("a.path", "b.path")
    pairs = rows.alias("a").join(rows.alias("b"), "place").where(
        (F.col("a.names")[0] <= F.col("b.names")[0]) & (F.size(common) >= min_seasons) & (common[0] == F.col("place"))
    )
    pairs = pairs.select("place", seasons(common).cast("long").alias("seasons"), F.col("a.names").alias("own"), F.col("b.names").alias("others"))
    pairs = pairs.where(F.col("seasons") >= min_seasons).join(F.broadcast(places.select("place", F.col("season").alias("first_season"))), "place")
    named = pairs.withColumn("one", F.explode("own")).withColumn("two", F.explode("others"))
    named = named.where((F.col("own")[0] != F.col("others")[0]) | (F.col("one") < F.col("two")))
    return named.select(F.least("one", "two").alias("player_a"), F.greatest("one", "two").alias("player_b"), "first_season", "seasons")


# ---------------------------------------------------------------- jobs


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.stats(spark, tables_dir)


def _both(spark: SparkSession, tables_dir: str):
    return tables.stats(spark, tables_dir), tables.salaries(spark, tables_dir)


def season_grain_job(spark, tables_dir):
    return season_grain(_stats(spark, tables_dir))


def salary_coverage_job(spark, tables_dir):
    return salary_coverage(*_both(spark, tables_dir))


def missing_salaries_job(spark, tables_dir):
    return missing_salaries(*_both(spark, tables_dir))


def team_payroll_job(spark, tables_dir):
    return team_payroll(*_both(spark, tables_dir))


def team_performance_view_job(spark, tables_dir):
    return team_performance_view(_stats(spark, tables_dir))


def team_payroll_comparison_job(spark, tables_dir):
    return team_payroll_comparison(*_both(spark, tables_dir))


def payroll_efficiency_frontier_job(spark, tables_dir):
    return payroll_efficiency_frontier(*_both(spark, tables_dir))


def salary_gini_job(spark, tables_dir):
    return salary_gini(*_both(spark, tables_dir))


def salary_team_share_job(spark, tables_dir):
    return salary_team_share(*_both(spark, tables_dir))


def team_roster_churn_job(spark, tables_dir):
    return team_roster_churn(_stats(spark, tables_dir))


def player_complete_view_job(spark, tables_dir):
    return player_complete_view(*_both(spark, tables_dir))


def traded_players_job(spark, tables_dir):
    return traded_players(_stats(spark, tables_dir))


def player_team_history_job(spark, tables_dir):
    return player_team_history(_stats(spark, tables_dir))


def player_career_summary_job(spark, tables_dir):
    return player_career_summary(*_both(spark, tables_dir))


def age_curve_job(spark, tables_dir):
    return age_curve(_stats(spark, tables_dir))


def award_counts_job(spark, tables_dir):
    return award_counts(_stats(spark, tables_dir))


def player_percentile_ranks_job(spark, tables_dir):
    return player_percentile_ranks(_stats(spark, tables_dir))


def value_zscore_job(spark, tables_dir):
    return value_zscore(*_both(spark, tables_dir))


def rookie_class_job(spark, tables_dir):
    return rookie_class(*_both(spark, tables_dir))


def sustained_improvers_job(spark, tables_dir):
    return sustained_improvers(_stats(spark, tables_dir))


def league_overview_job(spark, tables_dir):
    return league_overview(*_both(spark, tables_dir))


def salary_distribution_job(spark, tables_dir):
    return salary_distribution(*_both(spark, tables_dir))


def salary_band_value_job(spark, tables_dir):
    return salary_band_value(*_both(spark, tables_dir))


def position_value_trend_job(spark, tables_dir):
    return position_value_trend(*_both(spark, tables_dir))


def salary_performance_fit_job(spark, tables_dir):
    return salary_performance_fit(*_both(spark, tables_dir))


def league_salary_growth_job(spark, tables_dir):
    return league_salary_growth(tables.salaries(spark, tables_dir))


def median_salary_by_scoring_tier_job(spark, tables_dir):
    return median_salary_by_scoring_tier(*_both(spark, tables_dir))


def salary_outliers_job(spark, tables_dir):
    return salary_outliers(*_both(spark, tables_dir))


def trade_targets_job(spark, tables_dir):
    return trade_targets(*_both(spark, tables_dir))


def value_category_transitions_job(spark, tables_dir):
    return value_category_transitions(*_both(spark, tables_dir))


def frequent_teammates_job(spark, tables_dir):
    return frequent_teammates(_stats(spark, tables_dir))


def salary_cap_space_job(spark, tables_dir):
    return salary_cap_space(*_both(spark, tables_dir))


def contract_value_over_time_job(spark, tables_dir):
    return contract_value_over_time(*_both(spark, tables_dir))
