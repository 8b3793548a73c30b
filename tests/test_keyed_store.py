"""Merges into a keyed table: newest version wins, and a stopped merge is completed."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from barsmith.sinks.keyed_store import KeyedStore

SCHEMA = StructType([StructField("key", IntegerType()), StructField("version", IntegerType()),
                     StructField("value", StringType())])


def parity():
    return F.col("key") % 2


class StoppedStore(KeyedStore):
    """Loses the partition that it should replace, then stops."""

    def replace_partitions(self, rows):
        shutil.rmtree(f"{self.path}/part=1")
        raise RuntimeError("stopped")


def values(store: KeyedStore) -> dict[int, str]:
    return {row.key: row.value for row in store.read().collect()}


def test_newest_version_wins_in_any_order(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "table"), SCHEMA, ["key"], "version", parity)
    assert values(store) == {}
    assert store.merge(spark.createDataFrame([(1, 2, "new"), (2, 1, "a")], SCHEMA)) == 2
    assert store.merge(spark.createDataFrame([(1, 1, "old"), (3, 1, "b")], SCHEMA)) == 1
    assert store.merge(spark.createDataFrame([], SCHEMA)) == 0
    assert values(store) == {1: "new", 2: "a", 3: "b"}


def test_a_merge_stopped_while_replacing_files_is_completed(spark, tmp_path):
    place = (spark, str(tmp_path / "table"), SCHEMA, ["key"], "version", parity)
    KeyedStore(*place).merge(spark.createDataFrame([(1, 1, "kept"), (2, 1, "other")], SCHEMA))
    with pytest.raises(RuntimeError, match="stopped"):
        StoppedStore(*place).merge(spark.createDataFrame([(3, 1, "added")], SCHEMA))
    assert values(KeyedStore(*place)) == {1: "kept", 2: "other", 3: "added"}
