"""Golden cases for each column rule and the decoder, on rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions import cleaning, json as fjson
from eventflow.functions.tags import normalized_tags
from eventflow.functions.time import utc_day, utc_hour
from eventflow.operators.clean import clean_pins
from eventflow.operators.decode import explode_records
from tests import model

# Raw follower counts made up for the test, with the cleaned value of each.
FOLLOWERS = [
    ("25k", 25000), ("3M", 3000000), ("742", 742), (" 42 ", 42), ("-3k", -3000), ("1.5k", 1), ("2.5M", 2),
    ("k", 0), ("1kk", 1000000), ("2147M", 2147000000), ("3000M", None), ("10K", None), ("1,200", None),
    ("1e3", None), ("unknown", None), ("", None), (None, None), ("+7", 7), ("\t12\n", 12), ("1.", 1),
    (".5", None), ("99999999999", None), ("-2147483648", -2147483648), ("User Info Error", None),
]


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_follower_count_rule(spark):
    df = _one_col(spark, [v for v, _ in FOLLOWERS])
    got = [r[0] for r in df.select(cleaning.follower_count_value("v")).collect()]
    assert got == [w for _, w in FOLLOWERS]
    assert [model.clean_follower(v) for v, _ in FOLLOWERS] == [w for _, w in FOLLOWERS]


def test_marker_and_placeholder_repair(spark):
    # Values made up for the test.
    saves = ["Local save in /data/art", "/a/Local save in/b", "local save in /x", None]
    got = [r[0] for r in _one_col(spark, saves).select(cleaning.remove_marker("v")).collect()]
    assert got == [" /data/art", "/a//b", "local save in /x", None]
    tags = ["N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e", "art,N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e", "art,diy", None]
    got = [r[0] for r in _one_col(spark, tags).select(cleaning.repair_split_text("v")).collect()]
    assert got == ["No Tags Available", "art,No Tags Available", "art,diy", None]


def test_flag_to_bool(spark):
    got = [r[0] for r in _one_col(spark, [1, 0, 2, None], "int").select(cleaning.flag_to_bool("v")).collect()]
    assert got == [True, False, False, False]


def test_placeholder_filter_truth_table(spark):
    t, d = "No Title Data Available", "No description available Story format"
    titles = [t, "real", None]
    descs = [d, "real", None]
    rows = [(a, b) for a in titles for b in descs]
    df = spark.createDataFrame(rows, "title string, description string")
    got = {(r[0], r[1]): r[2] for r in df.select("title", "description", cleaning.is_informative()).collect()}
    keep = {
        (t, d): False, (t, "real"): True, (t, None): False,
        ("real", d): True, ("real", "real"): True, ("real", None): True,
        (None, d): False, (None, "real"): True, (None, None): False,
    }
    assert got == keep


# Payloads made up for the test, with the number of records each decodes to.
PAYLOADS = [
    ('{"index":1,"title":"a"}', 1), ('[{"title":"a"},{"title":"b"}]', 2), ('{"title":"a","extra":9}', 1),
    ('{"index":"7","title":"a"}', 1), ('{"index":3000000000,"title":"a"}', 1), ('{"Title":"a"}', 1),
    ("{}", 1), ("[null]", 1), ("[]", 0), ('[{"title":"a"},5]', 0), ("{bad", 0), ("", 0), (None, 0),
    ('{"title":"a"} trailing', 0), ('{"a":1}}', 0), ('1] [2', 0), ("{'title':'a'}", 0), ('{"a":NaN}', 0),
    ('"text"', 0), ("5", 0), ("null", 0), ('\n{\n "title": "pretty"\n}\n', 1), ('[[{"title":"a"}]]', 0),
    ('{"title":{"x":1}}', 1), ('{"title":"a","title":"b"}', 1), ('{"index":7.0}', 1),
]


def test_decoder_matches_model(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "i int, text string")
    rows = explode_records(df, "text", keep=["i"], pos_col="pos").collect()
    got = {}
    for r in rows:
        got.setdefault(r["i"], []).append({f: r[f] for f in model.WIRE})
    for i, (p, n) in enumerate(PAYLOADS):
        want = model.decode_text(p)
        assert len(want) == n, p
        assert got.get(i, []) == want, p


def test_json_shape_and_validity(spark):
    cases = [(None, "null"), ("", "empty"), ("{bad", "invalid"), ('{"a":1} x', "invalid"), ('{"a":1}', "object"),
             ("[1]", "array"), ("5", "other"), ("null", "other"), (' "s" ', "other"), ('{"a":1}{"b":2}', "invalid")]
    df = _one_col(spark, [c for c, _ in cases])
    got = [r[0] for r in df.select(fjson.json_shape("v")).collect()]
    assert got == [s for _, s in cases]


def test_single_line_json_keeps_value(spark):
    texts = ['{\n  "a": [1,\n 2.50],\r\n "b": "x y"\n}', '[\n{"k": 1}\n]', '"plain"']
    got = [r[0] for r in _one_col(spark, texts).select(fjson.single_line_json("v")).collect()]
    for t, g in zip(texts, got):
        assert "\n" not in g and "\r" not in g
        assert json.loads(g) == json.loads(t)


def test_clean_pins_rejects_boolean_flag(spark):
    df = spark.createDataFrame([("t", "d", True)], "title string, description string, downloaded boolean")
    with pytest.raises(ValueError):
        clean_pins(df)


def test_normalized_tags(spark):
    df = _one_col(spark, [" Art , diy,,ART, No Tags Available", None, "a,b"])
    got = [list(r[0]) for r in df.select(normalized_tags("v")).collect()]
    assert got == [["art", "diy"], [], ["a", "b"]]


def test_utc_calendar_ignores_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 2, 1, 3, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(utc_day("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h")).first()
        assert row["d"] == dt.date(2026, 2, 1)
        assert row["h"] == int(dt.datetime(2026, 2, 1, 3, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_history_versions_treat_nulls_as_equal(spark):
    import datetime as dt

    from eventflow.plans.log_queries import history_versions
    from eventflow.schemas import CLEAN_SCHEMA

    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    schema = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("pos", T.IntegerType()),
                           *CLEAN_SCHEMA.fields])

    def row(minutes, fc):
        return (base + dt.timedelta(minutes=minutes), 0, minutes, 0, None, "p", None, "d", fc, None, None, None, None, None, False)

    # Rows made up for the test: the same content (with nulls) twice, a
    # change, then back: three versions.
    rows = [row(0, None), row(90, None), row(200, 5), row(300, None)]
    got = sorted((r["valid_from"], r["records"]) for r in history_versions(spark.createDataFrame(rows, schema), 3600).collect())
    assert [n for _, n in got] == [2, 1, 1]


def test_history_versions_with_hot_pin_buckets(spark):
    import datetime as dt

    from eventflow.operators.sequence import adaptive_time_bucket
    from eventflow.plans.log_queries import history_versions
    from eventflow.schemas import CLEAN_SCHEMA

    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    schema = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("pos", T.IntegerType()),
                           *CLEAN_SCHEMA.fields])
    # Rows made up for the test: one hot pin with 60 rows, one cold pin.
    rows = []
    for i in range(60):
        fc = i // 3  # every three rows the follower count changes
        rows.append((base + dt.timedelta(seconds=37 * i), 0, i, 0, 1, "hot", "t", "d", fc, None, None, None, None, None, True))
    rows.append((base, 1, 0, 0, 2, "cold", "t", "d", 1, None, None, None, None, None, False))
    df = spark.createDataFrame(rows, schema)
    # With a tiny row target the hot pin is split into many narrow buckets.
    buckets = adaptive_time_bucket(df, "unique_id", "timestamp", "b", 3600, target_rows=5)
    assert buckets.filter("unique_id = 'hot'").select("b").distinct().count() > 5
    got = sorted((r["unique_id"], r["follower_count"], r["records"]) for r in history_versions(df, 3600, target_rows=5).collect())
    want = sorted([("hot", k, 3) for k in range(20)] + [("cold", 1, 1)])
    assert got == want


def test_replace_flag_column_moves_flag_last(spark):
    from eventflow.operators.clean import replace_flag_column

    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "downloaded int, title string")
    out = replace_flag_column(df)
    assert out.columns == ["title", "downloaded"]
    assert [r["downloaded"] for r in out.collect()] == [True, False, False]


def test_normalize_messages_splits_payloads(spark):
    from eventflow.operators.decode import normalize_messages

    # Payloads made up for the test: pretty-printed, scalar, truncated, empty.
    rows = [(0, 1, bytearray(b'{\n "a": 1,\n "x": [1, 2]\n}')), (0, 2, bytearray(b"5")),
            (1, 3, bytearray(b'{"a": ')), (1, 4, bytearray(b""))]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    parsed, rejected = normalize_messages(df)
    got = {r["offset"]: json.loads(r["record"]) for r in parsed.collect()}
    assert got == {1: {"a": 1, "x": [1, 2]}, 2: 5}
    assert sorted(r["offset"] for r in rejected.collect()) == [3, 4]
