"""Tables kept between runs, and ordered look-ups per key.  All rows are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventflow.operators.asof import first_at_or_after
from eventflow.plans import metrics, wide_store
from eventflow.plans.pin_series import fill_days

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def test_first_mark_at_or_after_each_event(spark):
    rng = random.Random(3)
    key = lambda: rng.choice(["hot"] * 9 + ["b", None])
    events = [(i, key(), _at(rng.randrange(200))) for i in range(400)]
    marks = [(key(), _at(rng.randrange(190)), rng.randrange(3), rng.randrange(9)) for _ in range(300)]
    found = first_at_or_after(
        spark.createDataFrame(events, "id int, k string, t timestamp"),
        spark.createDataFrame(marks, "k string, at timestamp, p int, o int"),
        "k", "t", ["at", "p", "o"], bucket_rows=20,
    )
    got = {r["id"]: (r["at"], r["p"], r["o"]) for r in found.collect()}
    naive = lambda t: t.replace(tzinfo=None)
    want = {
        i: min([(naive(at), p, o) for mk, at, p, o in marks if mk == k and k is not None and at >= t], default=(None,) * 3)
        for i, k, t in events
    }
    assert got == want


def _cells(spark, rows, store):
    schema = "unique_id string, title string, category string, timestamp timestamp, partition int, offset long, pos int"
    clean = spark.createDataFrame(rows, schema)
    for f in wide_store.CELL_FIELDS:
        if f not in clean.columns:
            clean = clean.selectExpr("*", f"cast(null as string) as `{f}`")
    wide_store.load_cells(wide_store.newest_cells(clean), store)
    return {(r["row_key"], r["column_name"]): r["cell_value"] for r in wide_store.stored_cells(spark, store).collect()}


def test_cells_keep_the_newest_version(spark, scratch):
    store = f"{scratch}/cells"
    first = [("a", "old", "art", _at(1), 0, 1, 0), ("a", "new", None, _at(2), 0, 2, 0), (None, "x", "y", _at(3), 0, 3, 0)]
    want = {("a", "title"): "new", ("a", "category"): "art"}
    assert _cells(spark, first, store) == want
    written = spark.read.parquet(store).count()
    assert _cells(spark, first, store) == want
    assert _cells(spark, [("a", "late", None, _at(1.5), 1, 9, 0)], store) == want
    assert spark.read.parquet(store).count() == written
    assert _cells(spark, [("a", "tie", "", _at(2), 1, 0, 0)], store) == {("a", "title"): "tie", ("a", "category"): ""}


def _pins(spark, rows):
    schema = "timestamp timestamp, category string, unique_id string"
    return metrics.daily_pins(spark.createDataFrame([(_at(24 * d), c, u) for d, c, u in rows], schema))


def test_late_rows_correct_published_days(spark, scratch, monkeypatch):
    metrics.publish_days(_pins(spark, [(0, "art", "a"), (0, "art", "a"), (0, None, "b"), (1, "art", "a")]), scratch)
    late = _pins(spark, [(0, "art", "a"), (0, "art", "c"), (0, "new", None), (0, None, "b"), (2, "art", "a")])
    day = START.date()
    want = {(day, "art", 2, 4, 1, 2), (day, "new", 0, 1, 0, 0), (day, None, 1, 2, 1, 1)}

    class Killed(Exception):
        pass

    def killed(pins, figures, root):
        # Ends after the figures, before the pins behind them.
        figures.select("day", "category", "rows", "pins", "version").write.mode("append").parquet(f"{root}/figures")
        raise Killed

    with monkeypatch.context() as patch, pytest.raises(Killed):
        patch.setattr(metrics, "_keep", killed)
        metrics.correct_days(late, scratch)
    assert metrics.correct_days(late, scratch).count() == 0
    figures = {(r["day"], r["category"], r["rows"], r["pins"]) for r in metrics.published_figures(spark, scratch).collect()}
    assert figures == {(d, c, rows, pins) for d, c, _, rows, _, pins in want} | {(_at(24).date(), "art", 1, 1)}
    # Only the changed figures were written again.
    assert spark.read.parquet(f"{scratch}/figures").count() == 3 + 3
    again = metrics.correct_days(_pins(spark, [(0, "art", "c")]), scratch)
    assert [tuple(r) for r in again.collect()] == [(day, "art", 4, 5, 2, 2)]


def test_gaps_are_filled_over_years(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    readings = spark.createDataFrame([("a", day(0), 1), ("a", day(900), 2), ("b", day(1000), 3)], "unique_id string, day date, follower_count int")
    got = {(r["unique_id"], r["day"]): (r["follower_count"], r["observed"]) for r in fill_days(readings, day(1000)).collect()}
    want = {("a", day(n)): (1 if n < 900 else 2, n in (0, 900)) for n in range(1001)} | {("b", day(1000)): (3, True)}
    assert got == want


def test_search_finds_the_best_pins(spark, scratch):
    from eventflow.plans.search import search, search_index, write_index

    rows = [("a", "Red bike", "a red, red bike", "Cycling"), ("b", "Blue bike", None, "No Tags Available"), ("c", "Café", "", None),
            ("d", "No Title Data Available", None, "No Tags Available"), ("e", "", "bike " * 50 + "red", "")]
    pins = spark.createDataFrame(rows, "unique_id string, title string, description string, tag_list string")
    write_index(search_index(pins), f"{scratch}/index")
    find = lambda *words: [r["unique_id"] for r in search(spark, f"{scratch}/index", list(words)).collect()]
    assert find("RED") == ["a", "e"] and find("blue", "bike")[0] == "b" and find("café") == ["c"]
    assert find("cafe") == find("title") == find("available") == []
    weights = [r["weight"] for r in spark.read.parquet(f"{scratch}/index").collect()]
    assert min(weights) > 0
