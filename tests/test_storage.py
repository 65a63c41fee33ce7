"""Pushed items and definition folders on a filesystem named by its URI."""

import json

import pytest

from vantage.operators import sinks
from vantage.sources import definitions


def test_items_reach_a_store_named_by_its_uri(spark, tmp_path):
    rows = spark.createDataFrame([("a", "1", '{"v": 1}'), ("a", "2", "[]"), ("b", "é", '{"v": "é"}')], "insight_name string, item_key string, item string")
    folder, store = f"file://{tmp_path}/store", sinks.JsonLinesStore
    pushed = sinks.write_partitions(rows.repartition(2), lambda: store(folder))
    counts = pushed.groupBy().sum("written", "failed").first()
    assert pushed.count() == 2
    kept = [json.loads(line) for part in (tmp_path / "store").iterdir() for line in part.read_text().splitlines()]
    assert (counts[0], counts[1]) == (2, 1)
    assert sorted((k["key"]["item_key"], k["item"]["v"]) for k in kept) == [("1", 1), ("é", "é")]


def test_a_root_without_definitions_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="input"):
        definitions.read_definition_files(spark, str(tmp_path))
