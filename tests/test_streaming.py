"""Streaming jobs and the incremental mart refresh give the batch results whatever the batching.

The sample price feed is cut into delivery files by delivery time.  The
streams read them one file per micro-batch, are stopped after part of the
deliveries and restarted when the rest arrive; a micro-batch is replayed by
taking back the mark that it is done.
"""

from __future__ import annotations

import glob
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelytics.plans import cleaning, marts, refresh
from panelytics.sources.tables import read_stored, read_table, write_table
from panelytics.streaming import feeds, versions
from panelytics.testing import compare
from tests.fixtures import frames, golden_tables, price_row, ts

PARTS = 4


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def deliver(spark, source, feed_dir, staging, parts, stamp="recorded_at"):
    """Copy the rows of each delivery-time slice in ``parts`` into ``feed_dir`` as one file each."""
    cuts = source.select(F.unix_micros(stamp).alias("t")).approxQuantile(
        "t", [i / PARTS for i in range(1, PARTS)], 0.0)
    bounds = [None] + [int(c) for c in cuts] + [None]
    os.makedirs(feed_dir, exist_ok=True)
    for k in parts:
        lo, hi = bounds[k], bounds[k + 1]
        t = F.unix_micros(stamp)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        out = f"{staging}/part-{k}"
        source.where(cond).coalesce(1).write.parquet(out)
        (produced,) = glob.glob(f"{out}/*.parquet")
        shutil.move(produced, f"{feed_dir}/delivery-{k}.parquet")


def replay_last_batch(checkpoint):
    """Make the next run repeat the last micro-batch, as after a failure just before it was recorded as done."""
    last = max(int(os.path.basename(f)) for f in glob.glob(f"{checkpoint}/commits/[0-9]*"))
    for mark in (f"{checkpoint}/commits/{last}", f"{checkpoint}/commits/.{last}.crc"):
        if os.path.exists(mark):
            os.remove(mark)


@pytest.fixture()
def price_feed(spark, small_root, scratch):
    source = read_table(spark, small_root, "prices")
    return source, f"{scratch}/feed", f"{scratch}/staging"


def test_price_ingest_stream_survives_restart_and_replay(spark, small_root, scratch, price_feed):
    source, feed, staging = price_feed
    categories = read_table(spark, small_root, "categories")
    work = f"{scratch}/work"
    deliver(spark, source, feed, staging, [0, 1])
    feeds.ingest_price_stream(spark, feed, categories, work, max_files_per_trigger=1)
    deliver(spark, source, feed, staging, [2, 3])
    clean, quarantined = feeds.ingest_price_stream(spark, feed, categories, work,
                                                   max_files_per_trigger=1)
    expected = cleaning.current_prices(source)
    assert as_rows(clean) == as_rows(cleaning.clean_prices(expected, categories))
    assert as_rows(quarantined) == as_rows(cleaning.quarantined_prices(expected, categories))
    before = as_rows(clean)
    replay_last_batch(f"{work}/checkpoint")
    clean_again, _ = feeds.ingest_price_stream(spark, feed, categories, work)
    assert as_rows(clean_again) == before


def test_annual_price_stream_equals_batch_means(spark, small_root, scratch, price_feed):
    source, feed, staging = price_feed
    categories = read_table(spark, small_root, "categories")
    work = f"{scratch}/annual"
    deliver(spark, source, feed, staging, [0, 1, 2])
    feeds.annual_price_stream(spark, feed, categories, work, max_files_per_trigger=1)
    deliver(spark, source, feed, staging, [3])
    result = feeds.annual_price_stream(spark, feed, categories, work, max_files_per_trigger=1)
    batch = marts.annual_prices(cleaning.clean_prices(cleaning.current_prices(source), categories),
                                categories)
    assert as_rows(result) == as_rows(batch)
    replay_last_batch(f"{work}/checkpoint")
    assert as_rows(feeds.annual_price_stream(spark, feed, categories, work)) == as_rows(batch)


def test_new_versions_replace_old_ones_and_copies_change_nothing():
    def rows(*values):
        return pd.DataFrame([(i, at, value, 1, 2, 7, region) for i, at, value, region in values],
                            columns=["id", *versions.ORDER])

    held, changes = versions.replace_versions(rows(), rows((1, 10, 5.0, None), (1, 10, None, "A"), (2, 10, 3.0, "B")))
    assert sorted(zip(changes["id"], changes["value"], changes["sign"])) == [(1, 5.0, 1), (2, 3.0, 1)]
    # A copy, an earlier delivery that comes late, and a revision.
    held, changes = versions.replace_versions(held, rows((1, 10, 5.0, None), (1, 9, 8.0, None), (2, 11, 4.0, "B")))
    assert sorted(zip(changes["id"], changes["value"], changes["sign"])) == [(2, 3.0, -1), (2, 4.0, 1)]
    assert sorted(zip(held["id"], held["value"])) == [(1, 5.0), (2, 4.0)]


def test_weekly_stream_and_late_alerts(spark, small_root, scratch, price_feed):
    source, feed, staging = price_feed
    categories = read_table(spark, small_root, "categories")
    deliver(spark, source, feed, staging, [0, 1])
    feeds.weekly_price_stream(spark, feed, categories, f"{scratch}/weekly", max_files_per_trigger=1)
    feeds.late_price_alert_stream(spark, feed, f"{scratch}/alerts", max_files_per_trigger=1)
    deliver(spark, source, feed, staging, [2, 3])
    weekly = feeds.weekly_price_stream(spark, feed, categories, f"{scratch}/weekly",
                                       max_files_per_trigger=1)
    batch = feeds.weekly_on_time(cleaning.clean_prices(cleaning.current_prices(source), categories))
    assert not compare(weekly, batch.columns, [tuple(r) for r in batch.collect()])
    late_rows = glob.glob(f"{scratch}/weekly/late/*/*.parquet")
    assert late_rows, "rows delivered after their week closed go to the side output"
    alerts = feeds.late_price_alert_stream(spark, feed, f"{scratch}/alerts", max_files_per_trigger=1)
    keys = [(r["id"], r["recorded_at"]) for r in alerts.collect()]
    assert len(keys) == len(set(keys))
    delay = F.unix_micros("recorded_at") - F.unix_micros("date_to")
    expected = (source.where(F.col("date_to").isNotNull() & (delay > 28 * 86_400_000_000))
                .select("id", "recorded_at").distinct())
    assert sorted(keys) == as_rows(expected)


def test_refresh_in_runs_with_an_interrupted_run_equals_full_build(spark, small_root, scratch):
    names = ["prices", "payroll", "categories", "industries", "value_types", "calculations"]
    t = {n: read_table(spark, small_root, n) for n in names}
    table_root = f"{scratch}/mart"
    cuts = refresh.delivery_cuts(t["prices"], t["payroll"], 3)
    first = refresh.refresh_mart(spark, t["prices"], t["payroll"], t["categories"], t["industries"],
                                 t["value_types"], t["calculations"], table_root,
                                 prices_upto=cuts[0][0], payroll_upto=cuts[0][1])
    assert first["years"]
    # an interrupted run leaves data without a commit behind
    left_over = refresh.read_mart(spark, table_root).withColumn("_run", F.lit("interrupted"))
    left_over.write.mode("append").partitionBy("year", "_run").parquet(f"{table_root}/year")
    for p_upto, w_upto in cuts[1:]:
        refresh.refresh_mart(spark, t["prices"], t["payroll"], t["categories"], t["industries"],
                             t["value_types"], t["calculations"], table_root,
                             prices_upto=p_upto, payroll_upto=w_upto)
    again = refresh.refresh_mart(spark, t["prices"], t["payroll"], t["categories"], t["industries"],
                                 t["value_types"], t["calculations"], table_root)
    assert again["years"] == []
    files = set(glob.glob(f"{table_root}/**", recursive=True))
    refresh.refresh_mart(spark, t["prices"], t["payroll"], t["categories"], t["industries"],
                         t["value_types"], t["calculations"], table_root)
    assert set(glob.glob(f"{table_root}/**", recursive=True)) == files, "a run without new rows writes nothing"
    stored = refresh.read_mart(spark, table_root)
    clean_p = cleaning.clean_prices(cleaning.current_prices(t["prices"]), t["categories"])
    clean_w = cleaning.clean_payroll(cleaning.current_payroll(t["payroll"]), t["industries"],
                                     t["value_types"], t["calculations"])
    full = marts.wage_price_mart(marts.annual_wages(clean_w, t["industries"]),
                                 marts.annual_prices(clean_p, t["categories"]))
    assert as_rows(stored) == as_rows(full)


def test_refresh_merges_each_feed_in_one_pass(spark, small_root, scratch, monkeypatch):
    names = ["prices", "payroll", "categories", "industries", "value_types", "calculations"]
    written = []
    monkeypatch.setattr(refresh, "write_partitions", lambda df, *args, **kwargs: written.append(df))
    refresh.refresh_mart(spark, *(read_table(spark, small_root, n) for n in names), f"{scratch}/mart")
    plan = written[0]._jdf.queryExecution().analyzed().toString().splitlines()
    for stamp in ("recorded_at#", "published_at#"):
        assert sum("Relation [" in line and stamp in line for line in plan) == 1


def test_refresh_finds_touched_years_without_reading_deliveries_twice(spark, scratch, monkeypatch):
    """Each scan takes either the new deliveries or the earlier ones."""
    day = [ts(2010, 1, d) for d in range(1, 8)]
    rows = [price_row(1, 1.0, 1, ts(2005), recorded=day[0]), price_row(2, 1.0, 1, ts(2006), recorded=day[0]),
            price_row(3, 1.0, 1, ts(2007), recorded=day[1]), price_row(4, 1.0, 1, ts(2004), recorded=day[1]),
            price_row(None, 1.0, 1, ts(2003), recorded=day[1]),
            # New: a copy, an id that moves to another year, one that loses its date, and rows without an id.
            price_row(1, 1.0, 1, ts(2005), recorded=day[3]), price_row(1, 1.0, 1, ts(2005), recorded=day[3]),
            price_row(2, 1.0, 1, ts(2008), recorded=day[4]), (3, 1.0, 1, None, None, None, day[4], None),
            price_row(None, 1.0, 1, ts(2002), recorded=day[4]), price_row(5, 1.0, 1, ts(2009), recorded=day[6])]
    frames(spark, {"prices": rows})["prices"].write.parquet(f"{scratch}/prices")
    prices = spark.read.parquet(f"{scratch}/prices")
    after, upto = (int(day[k].timestamp()) * 1_000_000 for k in (2, 5))
    plans, collect = [], type(prices).collect
    monkeypatch.setattr(type(prices), "collect", lambda df: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), collect(df))[1])
    year = F.year("date_from")
    assert refresh._touched(prices, "recorded_at", year, after, upto) == {2005, 2006, 2007, 2008}
    scans = [part.rpartition("Filter ")[2] for plan in plans for part in plan.split("Relation [")[:-1]]
    assert scans
    for kept in scans:
        assert ("> 2010-01-03" in kept) != ("<= 2010-01-03" in kept), kept
    assert refresh._touched(prices, "recorded_at", year, None, after) == {2004, 2005, 2006, 2007}
    assert refresh._touched(prices, "recorded_at", year, upto + 2 * 86_400_000_000, None) == set()


def test_the_newest_delivery_is_known_also_without_new_rows(spark):
    prices = frames(spark, {"prices": [price_row(1, 1.0, 1, ts(2005), recorded=ts(2010))]})["prices"]
    newest = int(ts(2010).timestamp()) * 1_000_000
    assert [refresh._latest(prices, "recorded_at", after) for after in (None, newest - 1, newest)] == [newest] * 3
    assert refresh._latest(prices.limit(0), "recorded_at", newest) is None


def test_refresh_writes_only_touched_years_and_drops_emptied_ones(spark, scratch):
    tables = golden_tables()
    root = f"{scratch}/mart"

    def run(price_rows):
        t = frames(spark, tables | {"prices": price_rows})
        done = refresh.refresh_mart(spark, *(t[n] for n in ("prices", "payroll", "categories", "industries",
                                                           "value_types", "calculations")), root)
        return done["years"], {r["year"] for r in refresh.read_mart(spark, root).select("year").distinct().collect()}

    def written():
        return {year: len(glob.glob(f"{root}/year/year={year}/*")) for year in (2006, 2007, 2008)}

    prices = [price_row(k, 10.0 + k, 1, ts(year, 6, 1)) for k, year in enumerate((2006, 2007, 2008))]
    assert run(prices) == ([2006, 2007, 2008], {2006, 2007, 2008})
    # The only price of 2007 turns out to belong to 2008.
    prices.append(price_row(1, 11.0, 1, ts(2008, 6, 1), recorded=ts(2010)))
    assert run(prices) == ([2007, 2008], {2006, 2008})
    assert written() == {2006: 1, 2007: 1, 2008: 2}


def test_stored_table_versions_replace_without_deleting(spark, scratch):
    root = f"{scratch}/table"
    write_table(spark.range(3), root)
    write_table(spark.range(5), root)
    assert read_stored(spark, root).count() == 5
    assert len(glob.glob(f"{root}/v*")) == 2
