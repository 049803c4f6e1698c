"""Plan checks: no cartesian products, nested-loop joins or Python
evaluation anywhere, and no keyed shuffle in decoding and cleaning."""

from __future__ import annotations

import pytest

from eventflow.plans import log_queries, pin_analytics, serving

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_is_narrow(spark, data_root):
    plan = _plan(log_queries.clean_topic_pins(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning" not in plan
    assert "rangepartitioning" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = pin_analytics.daily_category_counts(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in plan
    assert "EqualTo(topic,Pins)" in plan


# Jobs that decode two sources (the log and the landing bucket).
TWO_SOURCES = {"reconcile_topic_landing"}
