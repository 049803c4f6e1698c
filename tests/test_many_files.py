"""Tables stored as one file and as a folder of part files read alike."""

from __future__ import annotations

import os

import pytest

from eventflow.plans import common, log_queries, streams
from eventflow.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    """The same log and request bodies, as files and as folders."""
    one = os.path.join(data_root, "sf0.001")
    many = str(tmp_path_factory.mktemp("many"))
    for name in (common.MESSAGES, common.POSTS):
        read_table(spark, one, name).repartition(3).write.parquet(f"{many}/{name}.parquet")
    return one, many


@pytest.mark.parametrize(
    "job", [log_queries.clean_topic_pins, streams.scan_topic_stream, streams.stream_pins_to_table, streams.ingest_posts_stream]
)
def test_same_rows(spark, stored, job):
    one, many = (sorted(map(str, job(spark, tables).collect())) for tables in stored)
    assert one and one == many
