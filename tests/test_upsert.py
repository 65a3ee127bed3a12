from __future__ import annotations

from tablestats.streaming.upsert import VersionedTable

SCHEMA = "k string, j int, v long"


def _rows(table, spark):
    return sorted(map(tuple, table.read(spark).collect()), key=str)


def test_changed_keys_replace_all_their_rows(spark, scratch_dir):
    first = [("a", 1, 1), ("a", 1, 2), ("a", None, 3), (None, 1, 4), (None, None, 5), ("b", 1, 6)]
    later = [("a", 1, 7), (None, 1, 8), (None, 1, 8), ("c", 1, 9)]
    table = VersionedTable(scratch_dir + "/t", ["k", "j"], spark.createDataFrame([], SCHEMA).schema)
    table.replace(spark.createDataFrame(first, SCHEMA), 0)
    assert _rows(table, spark) == sorted(first, key=str)
    kept = [("a", None, 3), (None, None, 5), ("b", 1, 6)]
    for _ in range(2):  # a batch that is replayed gives the same version
        table.replace(spark.createDataFrame(later, SCHEMA).select("v", "j", "k"), 1)
        assert _rows(table, spark) == sorted(kept + later, key=str)
    table.replace(spark.createDataFrame([], SCHEMA), 2)
    assert _rows(table, spark) == sorted(kept + later, key=str)


def test_a_batch_is_computed_once(spark, scratch_dir):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).selectExpr("cast(id as string) k", "1 j", "id v").mapInArrow(counted, SCHEMA)
    table = VersionedTable(scratch_dir + "/t", ["k", "j"], rows.schema)
    for batch_id in range(3):
        table.replace(rows, batch_id)
        assert computed.value == 1000 * (batch_id + 1)
    assert table.read(spark).count() == 1000
