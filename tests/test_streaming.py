"""Streaming jobs: final tables equal a batch query over the whole feed,
also when the stream stops half way and resumes from its checkpoint."""

from __future__ import annotations

import os
import tempfile
from importlib import resources

from pyspark.sql import functions as F

from courtvalue.sources import tables
from courtvalue.streaming import feeds
from tests.oracle import assert_same


def _sql(name: str) -> str:
    return resources.files("courtvalue.streaming").joinpath(f"{name}.sql").read_text()


def _deliver_in_two_parts(spark, sf_dir, feed_dir):
    """Write the feed into ``feed_dir`` as received-time ordered files, in two deliveries."""
    feed = tables.basic_feed(spark, sf_dir)
    cut = feed.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first = feed.where(F.col("received_at") < cut)
    second = feed.where(F.col("received_at") >= cut)
    return (
        lambda: first.repartitionByRange(3, "received_at").write.mode("append").parquet(feed_dir),
        lambda: second.repartitionByRange(3, "received_at").write.mode("append").parquet(feed_dir),
    )


def test_latest_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    deliver_first, deliver_second = _deliver_in_two_parts(spark, sf001, f"{work}/feed")
    deliver_first()
    feeds.run_basic_feed_latest(spark, f"{work}/feed", f"{work}/table", f"{work}/ck")
    deliver_second()
    result = feeds.run_basic_feed_latest(spark, f"{work}/feed", f"{work}/table", f"{work}/ck")
    assert_same(result, _sql("basic_feed_latest_stream"), sf001)
    again = feeds.run_basic_feed_latest(spark, f"{work}/feed", f"{work}/table", f"{work}/ck")
    assert again.count() == result.count()


def test_weekly_intake_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    deliver_first, deliver_second = _deliver_in_two_parts(spark, sf001, f"{work}/feed")
    deliver_first()
    feeds.run_weekly_intake(spark, f"{work}/feed", f"{work}/table", f"{work}/ck")
    deliver_second()
    result = feeds.run_weekly_intake(spark, f"{work}/feed", f"{work}/table", f"{work}/ck")
    assert_same(result, _sql("feed_weekly_intake_stream"), sf001)


def test_stream_jobs_over_table_folder(spark, sf0001):
    latest = feeds.basic_feed_latest_stream_job(spark, sf0001)
    assert_same(latest, _sql("basic_feed_latest_stream"), sf0001)
    weekly = feeds.feed_weekly_intake_stream_job(spark, sf0001)
    assert_same(weekly, _sql("feed_weekly_intake_stream"), sf0001)


def test_stream_job_over_table_of_part_files(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    tables.basic_feed(spark, sf0001).repartition(2).write.parquet(f"{work}/stat_feed_basic.parquet")
    assert_same(feeds.basic_feed_latest_stream_job(spark, work), _sql("basic_feed_latest_stream"), sf0001)
