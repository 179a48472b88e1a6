"""Ingest of landed provider downloads into per-run raw-bars files."""

from __future__ import annotations

import datetime as dt
import math

from barlake.operators import ingest as ig
from barlake.sources.files import read_raw_bars_csv, write_raw_bars_csv
from barlake.sources.tables import FEED_ROWS, UNIVERSE

NAN = math.nan
R = dt.date(2026, 6, 22)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_ROWS)


def _universe(spark):
    return spark.createDataFrame([("AAA", "Tech"), ("BBB", "Energy "), ("CCC", "Tech"),
                                  ("DDD", "Tech")], UNIVERSE)


def _rows(spark):
    # Made-up provider rows: date forms, a corrupt download, an unrequested ticker.
    return _feed(spark, [
        (R, "AAA", "2026-06-19", 10.004, 10.5, 9.9, 10.125, 100.0),
        (R, "AAA", "2026-06-18 00:00:00+05:30", 10.0, 10.0, 10.0, NAN, 200.0),
        (R, "AAA", "2026-06-17T00:00:00-04:00", 9.0, 9.0, 9.0, 9.0, NAN),
        (R, "AAA", "2026-06-22", 11.0, 11.0, 11.0, 11.0, 1.0),          # the run date: dropped
        (R, "AAA", "2024-06-22", 1.0, 1.0, 1.0, 1.0, 1.0),              # R − 730 days: kept
        (R, "AAA", "2024-06-21", 1.0, 1.0, 1.0, 1.0, 1.0),              # older: dropped
        (R, "BBB", "2026-06-19", 5.0, 5.0, 5.0, 5.0, 5.0),
        (R, "BBB", "2026-06-19", 5.0, 5.0, 5.0, 5.0, 5.0),              # repeated row stays
        (R, "CCC", "2026-06-19", 7.0, 7.0, 7.0, 7.0, 7.0),
        (R, "CCC", "Invalid date", 7.0, 7.0, 7.0, 7.0, 7.0),            # whole download fails
        (R, "ZZZ", "2026-06-19", 1.0, 1.0, 1.0, 1.0, 1.0),              # not requested
    ])


def test_feed_status(spark):
    status = {r.ticker: (r.status, r.n_rows)
              for r in ig.feed_status(_rows(spark), _universe(spark)).collect()}
    assert status == {"AAA": ("ok", 6), "BBB": ("ok", 2), "CCC": ("failed", 2),
                      "DDD": ("empty", 0)}


def test_ingest_rules(spark):
    rows = ig.ingest_feeds(_rows(spark), _universe(spark)).collect()
    by = {}
    for r in rows:
        by.setdefault((r.ticker, r.date.isoformat()), []).append(r)
    assert set(by) == {("AAA", "2026-06-19"), ("AAA", "2026-06-18"), ("AAA", "2026-06-17"),
                       ("AAA", "2024-06-22"), ("BBB", "2026-06-19")}
    a = by[("AAA", "2026-06-19")][0]
    assert (a.open, a.close) == (10.0, 10.12)
    assert by[("AAA", "2026-06-18")][0].close is None
    assert by[("AAA", "2026-06-17")][0].volume is None
    assert len(by[("BBB", "2026-06-19")]) == 2
    assert by[("BBB", "2026-06-19")][0].sector == "Energy "


def test_summary(spark):
    s = ig.ingest_summary(ig.ingest_feeds(_rows(spark), _universe(spark))).collect()[0]
    assert (s.n_rows, s.n_stocks, s.min_date.isoformat(), s.max_date.isoformat()) == \
           (6, 2, "2024-06-22", "2026-06-19")


def test_csv_round_trip_and_untouched_runs(spark, scratch_dir):
    path = f"{scratch_dir}/raw"
    batch = ig.ingest_feeds(_rows(spark), _universe(spark))
    write_raw_bars_csv(batch, path)
    back = read_raw_bars_csv(spark, path).collect()
    assert len(back) == 6 and all(r.run_date == R for r in back)
    assert {r.date for r in back} >= {"2026-06-19", "2024-06-22"}
    # a later run whose downloads are all empty writes nothing and keeps the file
    empty = ig.ingest_feeds(_feed(spark, [(dt.date(2026, 6, 23), "ZZZ", "2026-06-22",
                                           1.0, 1.0, 1.0, 1.0, 1.0)]), _universe(spark))
    write_raw_bars_csv(empty, path)
    assert len(read_raw_bars_csv(spark, path).collect()) == 6
    # rewriting a run replaces its file
    write_raw_bars_csv(batch.limit(2), path)
    assert len(read_raw_bars_csv(spark, path).collect()) == 2


def test_normalize_fills_missing_columns(spark):
    narrow = spark.createDataFrame([(R, "AAA", "2026-06-19", 1.5)],
                                   "run_date date, ticker string, Date string, Close double")
    row = ig.normalize_columns(narrow).collect()[0]
    assert row.close == 1.5 and row.open is None and row.volume is None


def test_trailing_window_bounds(spark):
    as_of = dt.date(2025, 11, 5)
    first = as_of - dt.timedelta(days=730)
    rows = spark.createDataFrame([(first - dt.timedelta(days=1),), (first,),
                                  (as_of - dt.timedelta(days=1),), (as_of,)], "date date")
    kept = [r.date for r in ig.trailing_window(rows, as_of).collect()]
    assert sorted(kept) == [first, as_of - dt.timedelta(days=1)]


def test_day_is_cut_not_shifted_in_any_time_zone(spark):
    rows = spark.createDataFrame([("2025-01-02 00:00:00+05:30",), ("2025-01-02T00:00:00-04:00",)],
                                 "date_text string")
    for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        days = {r.d for r in rows.select(ig.leading_day(rows.date_text).alias("d")).collect()}
        assert days == {dt.date(2025, 1, 2)}
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_union_feeds_by_name(spark):
    a = spark.createDataFrame([(R, "AAA", "2026-06-19", 1.0)],
                              "run_date date, ticker string, Date string, Close double")
    b = spark.createDataFrame([(R, "BBB", 2.0, "2026-06-18", 5.0)],
                              "run_date date, ticker string, Open double, Date string, "
                              "Dividends double")
    both = ig.union_feeds([a, b, a])
    assert both.count() == 3
    row = ig.normalize_columns(both).where("ticker = 'BBB'").collect()[0]
    assert (row.open, row.close, row.date_text) == (2.0, None, "2026-06-18")


def test_landed_folders_read_as_one_feed(spark, scratch_dir):
    # Made-up downloads landed as <root>/run_date=…/ticker=…/ files of different shape.
    root = f"{scratch_dir}/landed"
    spark.createDataFrame([("2026-06-19", 1.0, 1.0, 1.0, 1.5, 10.0, 0.0)],
                          "Date string, Open double, High double, Low double, Close double, "
                          "Volume double, Dividends double") \
        .write.parquet(f"{root}/run_date=2026-06-22/ticker=AAA")
    spark.createDataFrame([("2026-06-19 00:00:00", 2.0, 2.0, 2.0, 2.5, 20.0)],
                          "Date string, Open double, High double, Low double, Close double, "
                          "Volume double") \
        .write.parquet(f"{root}/run_date=2026-06-22/ticker=BBB")
    from barlake.sources.files import read_feed_folders
    feed = read_feed_folders(spark, root)
    rows = {r.ticker: r for r in ig.feed_scan(feed, _universe(spark)).collect()}
    assert set(rows) == {"AAA", "BBB"} and rows["BBB"].close == 2.5
    assert rows["AAA"].run_date == R
