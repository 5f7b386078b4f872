"""Test schema discovery and table registration. All input is synthetic, including the corrupt records."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from listing_lake.operators.discovery import miscased_fields, nested_paths, type_drift
from listing_lake.plans.crawl import crawl_folders, crawl_raw_zone
from listing_lake.plans.sql import query_opsys_report, run_sql
from listing_lake.sources import catalog, zones
from listing_lake.sources.raw_table import list_raw_columns, scan_listings
from tests import payloads, plain
from tests.frames import assert_same_rows, read_data_files, make_dataframe, rows
from tests.lakes import inject_failure, write_raw_file


@pytest.fixture(scope="module")
def awkward_lines():
    edge_cases = (
        payloads.JSON_OBJECTS
        + payloads.CASE_MISMATCHED_OBJECTS
        + payloads.NON_OBJECT_JSON
        + payloads.INVALID_JSON
    )
    return edge_cases + payloads.random_json_texts(3000, seed=5)


def make_lines_df(spark, texts):
    return make_dataframe(
        spark,
        [(date(2024, 2, 1), text) for text in texts],
        "processing_date date, line_text string",
    )


def read_discovered_columns(spark, table):
    return spark.table(table).select(
        [
            catalog.quote_identifier(column.column_name)
            for column in list_raw_columns(spark, table)
        ]
    )


def parse_json_objects(texts):
    return [
        parsed
        for text in texts
        if (parsed := plain.try_parse_json(text, dict)) is not None
    ]


def test_recrawl_adds_partitions_and_columns_and_widens_types(spark, lake):
    write_raw_file(
        lake,
        "2024-01-31",
        [
            {"id": 1, "price": 5, "later": None, "mix": 1, "o": {"a": 1}},
            "",
            '{"id": 9, "cut',
        ],
    )
    table = crawl_raw_zone(spark, lake).table
    assert read_discovered_columns(spark, table).schema.simpleString() == (
        "struct<id:bigint,later:string,mix:bigint,o:struct<a:bigint>,price:bigint,processing_date:date>"
    )

    write_raw_file(
        lake,
        "2024-02-01",
        [
            {
                "id": 2,
                "price": 7.0,
                "later": 3,
                "mix": "x",
                "o": {"b": [True]},
                "Año `x`": 1,
            }
        ],
    )
    assert spark.table(table).count() == scan_listings(spark, table).count() == 1
    files_before = read_data_files(lake.raw_zone)
    for _ in range(2):
        assert crawl_raw_zone(spark, lake).dates == [
            date(2024, 1, 31),
            date(2024, 2, 1),
        ]
        assert read_discovered_columns(spark, table).columns == [
            "Año `x`",
            "id",
            "later",
            "mix",
            "o",
            "price",
            "processing_date",
        ]
        assert rows(read_discovered_columns(spark, table).orderBy("id")) == [
            (None, 1, None, "1", {"a": 1, "b": None}, 5.0, date(2024, 1, 31)),
            (1, 2, 3, "x", {"a": None, "b": [True]}, 7.0, date(2024, 2, 1)),
        ]
    assert read_data_files(lake.raw_zone) == files_before


def test_crawl_reads_only_changed_partitions(spark, lake, monkeypatch):
    write_raw_file(lake, "2024-02-01", [{"a": 1}])
    modified_file = write_raw_file(lake, "2024-02-02", [{"a": "text"}])
    crawl_raw_zone(spark, lake)
    modified_file.write_text('{"a": 2.5}\n')
    write_raw_file(lake, "2024-02-03", [{"b": 1}])

    scanned_dates, read_dates = [], zones.read_dates
    monkeypatch.setattr(
        zones,
        "read_dates",
        lambda *args: scanned_dates.extend(args[2]) or read_dates(*args),
    )
    for _ in range(2):
        assert (
            crawl_raw_zone(spark, lake).fields.simpleString()
            == "struct<a:double,b:bigint>"
        )
        assert sorted(scanned_dates) == [date(2024, 2, 2), date(2024, 2, 3)]


def test_table_is_not_dropped_when_schema_is_unchanged(spark, lake, monkeypatch):
    write_raw_file(lake, "2024-02-01", [{"a": 1}])
    assert spark.table(crawl_raw_zone(spark, lake).table).count() == 1
    write_raw_file(lake, "2024-02-01", [{"a": 2}])
    write_raw_file(lake, "2024-02-02", [{"a": 3}])
    inject_failure(monkeypatch, catalog, "unregister", call=1)
    assert spark.table(crawl_raw_zone(spark, lake).table).count() == 3


def test_crawl_without_json_objects_succeeds_and_creates_no_table(spark, lake):
    assert not spark.catalog.tableExists(crawl_raw_zone(spark, lake).table)
    Path(lake.raw_zone, "processing_date=2024-02-01").mkdir(parents=True)
    assert not spark.catalog.tableExists(crawl_raw_zone(spark, lake).table)
    assert zones.read_lines(spark, lake.raw_zone).isEmpty()
    write_raw_file(lake, "2024-02-01", ["[]", "{"])
    assert not spark.catalog.tableExists(crawl_raw_zone(spark, lake).table)
    assert spark.catalog.databaseExists(lake.database)


def test_empty_objects_create_table_with_only_partition_column(spark, lake):
    write_raw_file(lake, "2024-02-01", [{}, {"processing_date": 1}])
    table = crawl_raw_zone(spark, lake).table
    assert list_raw_columns(spark, table) == [
        ("processing_date", "processing_date", "date", True)
    ]
    assert rows(query_opsys_report(spark, lake.database, *[date(2024, 2, 1)] * 2)) == [
        (None, 0, None, None, None)
    ]
    assert spark.table(table).count() == 2


def test_fields_differing_in_case_become_separate_columns(spark, lake):
    write_raw_file(
        lake,
        "2024-02-01",
        [
            {"Company": "A", "processing_date": "hidden", "_corrupt_record": 1},
            {"company": "b"},
        ],
    )
    assert ("company", "company_2", "string", False) in list_raw_columns(
        spark, crawl_raw_zone(spark, lake).table
    )
    assert_same_rows(
        run_sql(
            spark,
            lake.database,
            "SELECT company, company_2, _corrupt_record, processing_date FROM laptops_json",
        ),
        [("A", None, 1, date(2024, 2, 1)), (None, "b", None, date(2024, 2, 1))],
    )


def test_nested_schema_inference_is_case_sensitive(spark, lake):
    write_raw_file(
        lake, "2024-02-01", [{"A": {"b": 1}}, {"a": {"b": 1}}, {"a": {"B": 1}}]
    )
    assert (
        crawl_raw_zone(spark, lake).fields.simpleString()
        == "struct<A:struct<b:bigint>,a:struct<B:bigint,b:bigint>>"
    )


def test_table_with_missing_location_can_be_reregistered(spark, lake):
    catalog.register_parquet(
        spark,
        catalog.qualify_lake_table(spark, lake, "laptops_json"),
        lake.path("gone"),
        "a bigint",
    )
    write_raw_file(lake, "2024-02-01", [{"a": 1}])
    assert spark.table(crawl_raw_zone(spark, lake).table).count() == 1


def test_any_field_name_can_be_registered(spark, lake):
    names = [
        "",
        " ",
        "a.b",
        "a: OBJECT<",
        "`",
        "'",
        "\\",
        "select",
        "1e2",
        "${env:HOME}",
        "line\nbreak",
        "VARIANT",
    ]
    write_raw_file(
        lake,
        "2024-02-01",
        [dict.fromkeys(names, 1) | {"inner": dict.fromkeys(names, 1.5), "none": {}}],
    )
    (row,) = spark.table(crawl_raw_zone(spark, lake).table).collect()
    assert all(row[name] == 1 and row.inner[name] == 1.5 for name in names)


def test_raw_table_scan_uses_strict_parsing(spark, lake, awkward_lines):
    texts = [text.replace("\n", " ") for text in awkward_lines]
    write_raw_file(lake, "2024-02-01", texts)
    listings_df = scan_listings(spark, crawl_raw_zone(spark, lake).table)
    expected = list(map(plain.report_fields, parse_json_objects(texts)))
    assert_same_rows(
        listings_df.select("laptop_id", "company", "opsys", "price"), expected
    )
    query = (
        "SELECT laptop_id, company, opsys, parse_price(price_euros) FROM laptops_json"
    )
    assert_same_rows(run_sql(spark.newSession(), lake.database, query), expected)


def test_date_range_filter_prunes_partitions(spark, lake):
    listing = {
        "laptop_ID": 1,
        "Company": "A",
        "OpSys": "Linux",
        "Price_euros": "5",
        "processed_at": "x",
    }
    write_raw_file(lake, "2024-02-01", [listing])
    out_of_range_file = write_raw_file(lake, "2024-02-02", [listing])
    crawl_raw_zone(spark, lake)
    # The file is not valid gzip, so reading it would fail the query.
    out_of_range_file.rename(out_of_range_file.with_suffix(".gz"))
    day = date(2024, 2, 1)
    assert rows(query_opsys_report(spark, lake.database, day, day)) == [
        ("Linux", 1, 5.0, 5.0, 5.0)
    ]
    assert spark.catalog.currentDatabase() == "default"


def test_folders_are_registered_with_merged_schema(spark, lake):
    populated_path = lake.processed("filled")
    missing_path = lake.processed("missing")
    make_dataframe(spark, [(1,)], "a bigint").write.parquet(populated_path)
    assert crawl_folders(
        spark, lake.database, [populated_path + "/", missing_path]
    ) == ["filled"]
    make_dataframe(spark, [(2, "x")], "a bigint, b string").write.parquet(
        populated_path, mode="append"
    )
    crawl_folders(spark, lake.database, [populated_path, missing_path])
    assert_same_rows(
        run_sql(spark, lake.database, "SELECT a, b FROM filled"), [(1, None), (2, "x")]
    )
    assert [table.name for table in spark.catalog.listTables(lake.database)] == [
        "filled"
    ]


def test_managed_table_is_never_replaced(spark, lake):
    table = catalog.qualify_lake_table(spark, lake, "laptops_json")
    spark.range(3).write.saveAsTable(table)
    write_raw_file(lake, "2024-02-01", [{"a": 1}])
    with pytest.raises(ValueError, match="not an external table"):
        crawl_raw_zone(spark, lake)
    assert spark.table(table).count() == 3


@pytest.mark.parametrize("step", [1, -1])
def test_type_merging_is_order_independent(spark, lake, step):
    for day, listing in enumerate(
        [{"a": None, "b": []}, {"a": 1, "c": {}}, {"a": 2**64, "c": True}][::step],
        start=1,
    ):
        write_raw_file(lake, f"2024-02-0{day}", [listing])
    assert (
        crawl_raw_zone(spark, lake).fields.simpleString()
        == "struct<a:double,b:array<string>,c:string>"
    )


def test_values_beyond_max_schema_depth_keep_their_types(spark, lake, caplog):
    write_raw_file(
        lake, "2024-02-01", ['{"b": 1, "a": ' + "[" * 500 + "7" + "]" * 500 + "}"]
    )
    schema = crawl_raw_zone(spark, lake).fields
    assert (
        schema.simpleString()
        == "struct<a:" + "array<" * 32 + "variant" + ">" * 32 + ",b:bigint>"
    )
    leaf_expr = f"variant_get(a{'[0]' * 32}, '${'[0]' * 468}')"
    result_df = run_sql(
        spark,
        lake.database,
        f"SELECT int({leaf_expr}), schema_of_variant({leaf_expr}) FROM laptops_json",
    )
    assert rows(result_df) == [(7, "BIGINT")] and "further in: a" in caplog.text


def test_high_cardinality_keys_become_map_without_data_loss(spark, lake):
    write_raw_file(
        lake,
        "2024-02-01",
        [
            {"id": n, "stock": {f"shop {n}": n}, "size": {"cm": 1}}
            for n in range(100_000)
        ],
    )
    schema = crawl_raw_zone(spark, lake).fields
    assert (
        schema.simpleString()
        == "struct<id:bigint,size:struct<cm:bigint>,stock:map<string,variant>>"
    )
    result_df = run_sql(
        spark,
        lake.database,
        "SELECT count_if(bigint(stock['shop ' || id]) = id) FROM laptops_json",
    )
    assert rows(result_df) == [(100_000,)]


def test_miscased_value_counts_as_lost_only_if_valid_and_canonical_value_is_not(spark):
    assert_same_rows(
        miscased_fields(make_lines_df(spark, payloads.CASE_MISMATCHED_OBJECTS)),
        [
            ("Company", "company", 2, 1),
            ("Company", "COMPANY", 1, 0),
            ("laptop_ID", "Laptop_ID", 1, 1),
            ("laptop_ID", "laptop_id", 1, 0),
            ("OpSys", "opsys", 1, 0),
            ("OpSys", "OPSYS", 1, 0),
            ("Price_euros", "price_euros", 1, 1),
            ("Price_euros", "PRICE_EUROS", 1, 0),
            ("*", "*", 3, 2),
        ],
    )


def test_type_drift_counts_match_python_reference(spark, awkward_lines):
    json_types = {type(None): "null", bool: "boolean", int: "integer", float: "double"}
    json_types |= {str: "string", list: "array", dict: "object"}
    expected = Counter(
        (name, json_types[type(value)])
        for listing in parse_json_objects(awkward_lines)
        for name, value in listing.items()
    )
    drift_df = type_drift(make_lines_df(spark, awkward_lines)).select(
        "field_name", "value_kind", "line_count"
    )
    assert_same_rows(drift_df, [(*key, count) for key, count in expected.items()])


def test_nested_paths_are_found_at_any_depth(spark, awkward_lines):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }

    def collect_paths(listing):
        nodes = [("$", listing)]
        for path, value in nodes:
            nodes += (
                [(f"{path}.{name}", child) for name, child in value.items()]
                if isinstance(value, dict)
                else []
            )
            nodes += (
                [(f"{path}[]", child) for child in value]
                if isinstance(value, list)
                else []
            )
        return [
            (path, json_types.get(type(value), "number")) for path, value in nodes[1:]
        ]

    texts = [
        *awkward_lines,
        '{"d":' * 990 + "[]" + "}" * 990,
        json.dumps({"wide": [[n] for n in range(5000)]}),
    ]
    texts += ['{"":' + "[" * depth + "]" * depth + "}" for depth in range(196, 202)]
    texts += [
        '{"x.y": 1, "x": {"y": 2}}',
        '{"x[]": 1, "x": [2]}',
        '{"x": {"y.z": 1, "y": {"z": 2}}}',
    ]
    paths_per_line = [collect_paths(listing) for listing in parse_json_objects(texts)]
    value_counts = Counter(key for keys in paths_per_line for key in keys)
    line_counts = Counter(key for keys in paths_per_line for key in set(keys))
    assert_same_rows(
        nested_paths(make_lines_df(spark, texts)),
        [(*key, value_counts[key], line_counts[key]) for key in value_counts],
    )
