"""Versioned tables and exports."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tabeval.sources import exports, versions


def test_equal_keys_are_replaced_and_versions_stay(spark, tmp_path):
    table, schema = str(tmp_path / "results"), "name string, part int, score double"
    versions.upsert(spark.createDataFrame([("a", 1, 0.1), (None, 1, 0.2), ("b", 1, 0.3)], schema), table, ["name", "part"])
    latest = versions.upsert(spark.createDataFrame([("a", 1, 0.5), (None, 1, 0.6), ("a", 2, 0.7)], schema), table, ["name", "part"])
    assert sorted(latest.collect(), key=str) == sorted([("a", 1, 0.5), (None, 1, 0.6), ("a", 2, 0.7), ("b", 1, 0.3)], key=str)
    assert versions.read_version(spark, table, 0).count() == 3 and versions.version_count(spark, table) == 2


def test_an_unfinished_write_is_never_seen(spark, tmp_path):
    table = str(tmp_path / "results")
    versions.upsert(spark.range(3), table, ["id"])
    # What a writer leaves that stopped before its version counted.
    spark.range(9).write.parquet(os.path.join(table, "data", "stopped"))
    assert versions.read_version(spark, table).count() == 3
    assert versions.upsert(spark.range(2, 5), table, ["id"]).count() == 5


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path):
    table = str(tmp_path / "results")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: versions.upsert(spark.range(10 * i, 10 * i + 3), table, ["id"]), range(4)))
    assert versions.read_version(spark, table).count() == 12 and versions.version_count(spark, table) == 4


ODD = [(1, None, None, None), (2, "", 0.1 + 0.2, True), (3, 'say "no", or\nnot\r\n', float("inf"), False), (4, " blank ", float("nan"), None),
       (5, "é\\n\\", -0.0, True), (6, "null", 1e-300, True), (7, "a\tb,'c'", None, None)]


def test_exports_return_every_value(spark, tmp_path):
    df = spark.createDataFrame(ODD, "id int, text string, amount double, flag boolean")
    for back in exports.export(df, str(tmp_path / "out")).values():
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_a_lossy_export_is_refused(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(exports.FORMATS, "csv", ({"header": True, "emptyValue": ""}, {"header": True}))
    with pytest.raises(exports.ExportError, match="csv"):
        exports.export(spark.createDataFrame([("",), ("x",)], "text string"), str(tmp_path / "out"))
