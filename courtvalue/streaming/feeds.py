"""Structured Streaming jobs over the basic-stats feed.

The feed lands as Parquet files in a folder; the jobs read it with a fixed schema as a file stream. Each job keeps
its progress in a checkpoint folder, so a stopped job resumes where it left off.

A job reduces each micro-batch by itself and stores the result as one part of a table. Reading reduces the parts in
the same way once more, so neither late files nor the split into batches matter, and no state is held between
batches. A batch that is replayed after a failure replaces its own part. When a run has taken in all files, it
merges the parts into one: reading then costs what the table's rows cost, however many batches built it.

* ``newest_snapshots``: the greatest snapshot by (as_of_date, received_at) per player id, season and team. A late,
  older snapshot never replaces a newer one.
* ``weekly_player_counts``: deliveries per season, received week (Monday 00:00 UTC) and player. Weekly totals with
  exact distinct players are summed from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.operators.latest import latest_per_key
from courtvalue.session import job_dir
from courtvalue.sources import tables
from courtvalue.sources.versioned import Store

FEED_KEY = ["api_player_id", "season", "team"]
LATEST_COLUMNS = [
    "api_player_id",
    "player_name",
    "season",
    "team",
    "games_played",
    "pg_points",
    "pg_rebounds",
    "pg_assists",
    "total_points",
    "as_of_date",
    "received_at",
    "batch_id",
]
# Windows are aligned to the epoch, a Thursday; four days later is Monday.
WEEK = "7 days"
MONDAY_OFFSET = "4 days"
LATE_AFTER = "7 days"


def read_feed_stream(spark: SparkSession, feed: str, files_per_batch: int = 1) -> DataFrame:
    """The basic feed as a stream of files, oldest first; ``feed`` is a folder, or a pattern of files or folders."""
    return (
        spark.readStream.schema(tables.BASIC_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed)
    )


def feed_table(tables_dir: str) -> str:
    """The feed table as a pattern: a file stream can't read a path that is a single file, but a pattern may match one."""
    return f"{tables_dir.rstrip('/')}/{{stat_feed_basic.parquet}}"


#: The table of a store that a feed job builds.
FEED_TABLE = "feed"


def add_delivery(store: Store, rows: DataFrame, delivery: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Store one delivery, reduced by itself. The same delivery again replaces its rows."""
    store.write(reduce(rows), FEED_TABLE, part=delivery)
    store.commit()


def merge_deliveries(store: Store, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the files of all deliveries into one set, and return the table.

    Readers see the old files or the new ones. Files that this store wrote itself and that no reader needs go.
    """
    if len(store.tables[FEED_TABLE].parts) > 1:
        store.write(reduce(store.read(FEED_TABLE)), FEED_TABLE)
        store.commit()
        store.remove_unused()
    return store.read(FEED_TABLE)


def take_in(
    stream: DataFrame, root: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Process every available file of a feed into the table under ``root`` and return the table."""
    store = Store(stream.sparkSession, root)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_delivery(store, prepare(batch), f"batch {batch_id}", reduce)

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return merge_deliveries(store, reduce)


def newest_snapshots(feed: DataFrame) -> DataFrame:
    """The newest snapshot per player id, season and team, with all columns of the feed."""
    return latest_per_key(feed, FEED_KEY, ["as_of_date", "received_at"]).select(feed.columns)


def run_basic_feed_latest(spark: SparkSession, feed: str, target: str, checkpoint: str) -> DataFrame:
    """Process every available feed file into the current table and return it."""
    current = take_in(read_feed_stream(spark, feed), target, checkpoint, lambda batch: batch, newest_snapshots)
    return current.select(LATEST_COLUMNS)


def feed_intake(feed: DataFrame) -> DataFrame:
    """Season, received week and player of each delivered row, and whether it came late."""
    late = F.col("received_at") > F.col("as_of_date") + F.expr(f"INTERVAL {LATE_AFTER}")
    week = F.window("received_at", WEEK, WEEK, MONDAY_OFFSET)
    return feed.select(
        "season", week.start.alias("week_start"), "api_player_id", F.lit(1).cast("long").alias("records"), F.coalesce(late, F.lit(False)).cast("long").alias("late_records")
    )


def weekly_player_counts(intake: DataFrame) -> DataFrame:
    """Records and late records per season, week and player."""
    key = ["season", "week_start", "api_player_id"]
    return intake.groupBy(*key).agg(F.sum("records").alias("records"), F.sum("late_records").alias("late_records"))


def run_weekly_intake(spark: SparkSession, feed: str, target: str, checkpoint: str) -> DataFrame:
    """Process every available feed file into the weekly counts and return the totals."""
    counts = take_in(read_feed_stream(spark, feed), target, checkpoint, feed_intake, weekly_player_counts)
    return counts.groupBy("season", "week_start").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("distinct_players"), F.sum("late_records").alias("late_records")
    )


def feed_totals(current: DataFrame) -> DataFrame:
    """What the current feed table holds for each season and team."""
    return current.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("games_played").alias("games"),
        F.coalesce(F.sum("total_points"), F.lit(0)).alias("points"),
        F.max("as_of_date").alias("last_as_of"),
    )


def basic_feed_latest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the basic feed into the current-snapshot table under the shared folder."""
    root = job_dir(spark, "basic_feed_latest", tables.table_path(tables_dir, "stat_feed_basic"))
    return run_basic_feed_latest(spark, feed_table(tables_dir), f"{root}/table", f"{root}/checkpoint")


def feed_weekly_intake_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the basic feed into weekly intake counts under the shared folder."""
    root = job_dir(spark, "feed_weekly_intake", tables.table_path(tables_dir, "stat_feed_basic"))
    return run_weekly_intake(spark, feed_table(tables_dir), f"{root}/table", f"{root}/checkpoint")
