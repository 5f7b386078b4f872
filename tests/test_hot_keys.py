"""Salting, triggered here by a low row threshold, spreads a hot key across tasks without changing results."""

import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id

from listing_lake.operators import joins
from listing_lake.queries.live import STREAM_PRICE_CHANGES_SQL
from listing_lake.queries.publishing import PUBLISH_ACCOUNTING_SQL, publish_accounting
from listing_lake.queries.quality import same_model_groups
from listing_lake.session import temporary_settings
from listing_lake.sources.stream import watch_stream
from listing_lake.streaming.prices import PriceChanges
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP
from tests.frames import assert_same_rows, rows
from tests.lakes import publish_records
from tests.snapshots import run_duckdb_query, table_rows


@pytest.fixture
def salt_early(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)


def test_salted_join_spreads_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(9000).withColumn("key", greatest("id", lit(6000)))
    counts_df = skewed_df.groupBy("key").count()
    shuffle_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_config):
        joined_df = joins.salted_join(
            skewed_df,
            counts_df,
            ["key"],
            "left",
            joins.find_hot_keys(skewed_df, ["key"]),
        )
        assert (
            max(
                count
                for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
            )
            < 2500
        )
        assert_same_rows(joined_df, skewed_df.join(counts_df, "key"))
    assert joins.find_hot_keys(skewed_df, ["id"]) is None


def test_salting_preserves_model_groups(spark, data_dir, monkeypatch):
    unsalted = rows(same_model_groups(spark, str(data_dir / "sf0.001")))
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    assert_same_rows(same_model_groups(spark, str(data_dir / "sf0.001")), unsalted)


def test_salting_preserves_accounting_of_repeated_uploads(spark, snapshots, salt_early):
    expected = run_duckdb_query(snapshots["odd"], PUBLISH_ACCOUNTING_SQL)
    assert_same_rows(publish_accounting(spark, snapshots["odd"]), expected)


def test_salting_preserves_price_changes(spark, lake, snapshots, salt_early):
    records = table_rows(snapshots["odd"], "stream_records")
    publish_records(lake, records[0::2])
    publish_records(lake, records[1::2])
    changes = PriceChanges(spark, lake)
    changes.start(
        watch_stream(spark, lake.stream, batch_bytes=1), UNTIL_CAUGHT_UP
    ).awaitTermination()
    assert_same_rows(
        changes.read(), run_duckdb_query(snapshots["odd"], STREAM_PRICE_CHANGES_SQL)
    )
