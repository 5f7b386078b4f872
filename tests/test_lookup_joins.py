"""Joins with a narrow lookup table do not buffer listings in task memory. All input is synthetic."""

from pyspark.sql.functions import expr, lit

from listing_lake.learning.opsys_model import predict_opsys
from listing_lake.session import temporary_settings
from listing_lake.sources import scratch

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_too_large_to_broadcast_uses_shuffled_hash_join_without_sort(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    columns = dict.fromkeys(
        ["company", "typename", "cpu", "ram", "drive", "weight", "opsys"],
        expr("'n' || (id % 20)"),
    )
    listings_df = spark.range(1000).withColumns(columns | {"inches": lit(14.0)})
    with temporary_settings(spark, NO_BROADCAST_CONFIG):
        predictions_df = predict_opsys(listings_df, listings_df)
        predictions_df.explain()
        assert predictions_df.filter("predicted_opsys = opsys").count() == 1000
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_lookup_too_large_for_task_memory_uses_spillable_sort_merge_join(spark, capsys):
    with temporary_settings(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.shuffle.partitions": "1"}
    ):
        lookup_df = scratch.materialize_lookup_table(
            spark.range(2_100_000), "numbers", hashed=True
        )
        spark.range(10).join(lookup_df, "id", "left").explain()
    assert "SortMergeJoin" in capsys.readouterr().out
