"""Property tests on generated rows: exact round trips and agreement with
the brute-force model.  Every record, body and count text here is made up by
the generators for the test."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.functions.cleaning import follower_count_value
from eventflow.functions.json import ascii_json, payload_text
from eventflow.schemas import CONTRACT_FIELDS
from tests import model

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)

RECORD = st.fixed_dictionaries(
    {f: (INT32 if f in ("index", "downloaded") else TEXT) for f in CONTRACT_FIELDS}
)

SETTINGS = settings(
    max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


FIELD_VALUE = st.one_of(
    st.none(), TEXT, st.integers(min_value=-(2**64), max_value=2**64), st.booleans(),
    st.floats(allow_nan=False, allow_infinity=False), st.lists(st.integers(), max_size=2),
)
BODY = st.one_of(
    st.dictionaries(st.sampled_from([*CONTRACT_FIELDS, "poster_name", "Title", "x"]), FIELD_VALUE, max_size=13),
    st.fixed_dictionaries({f: FIELD_VALUE for f in CONTRACT_FIELDS}),
)


COUNT_TEXT = st.text(alphabet="0123456789kKM.,+- \te", max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), COUNT_TEXT), min_size=1, max_size=20))
def test_follower_rule_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(follower_count_value("v")).collect()]
    assert got == [model.clean_follower(v) for v in values]


@SETTINGS
@given(st.lists(st.recursive(st.none() | st.booleans() | TEXT | st.integers(), lambda c: st.lists(c, max_size=3)
                             | st.dictionaries(TEXT, c, max_size=3), max_leaves=6), min_size=1, max_size=6))
def test_ascii_json_round_trip(spark, values):
    texts = [json.dumps(v, ensure_ascii=False) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(ascii_json(F.col("t"))).collect()]
    for t, o in zip(texts, out):
        assert o.isascii()
        assert json.loads(o) == json.loads(t)


def test_payload_text_reads_utf8(spark):
    df = spark.createDataFrame([(bytearray("café".encode()),)], "value binary")
    assert df.select(payload_text("value")).first()[0] == "café"
