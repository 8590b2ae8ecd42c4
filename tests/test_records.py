"""Test nested product records, their JSON export, and search pagination."""

import json
from pathlib import Path

import pytest

from officine import Catalogue, open_catalogue
from officine.jobs import exports
from officine.plans import products
from officine.reports import records, search
from officine.schemas import CHILD_FEEDS, PRODUCTS
from tests.helpers import assert_matches_statement, read_rows, rows, make_table
from tests.plan_log import force_execution, executed_plans, walk_nodes


def reference_nested_records(data_dir):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row.values()]

    children = {
        feed.name: sorted(read_rows(data_dir, feed.name), key=nulls_first_key)
        for feed in CHILD_FEEDS
    }
    return [
        {
            "specialite": product,
            **{
                name: [
                    child
                    for child in table
                    if product["cis"] is not None and child["cis"] == product["cis"]
                ]
                for name, table in children.items()
            },
        }
        for product in read_rows(data_dir, "specialites")
    ]


def collect_as_dicts(df):
    return [
        row.asDict(recursive=True)
        for row in df.select(*records.RECORD_SCHEMA.names).collect()
    ]


def test_product_detail_nests_all_child_rows_in_order(spark, awkward_dir):
    nested_records = collect_as_dicts(products.product_detail(spark, awkward_dir))
    assert sorted(nested_records, key=repr) == sorted(
        reference_nested_records(awkward_dir), key=repr
    )


@pytest.mark.parametrize("pushed_codes", [1000, 1])
def test_detail_requests_return_matching_record_or_nulls(
    spark, awkward_dir, monkeypatch, pushed_codes
):
    monkeypatch.setattr(records, "MAX_PUSHED_CODES", pushed_codes)
    records_by_cis = {
        record["specialite"]["cis"]: record
        for record in reference_nested_records(awkward_dir)
    }
    records_by_cis.pop(None)
    expected = [
        {
            "request_id": request["request_id"],
            "cis": request["cis"],
            "found": request["cis"] in records_by_cis,
            **records_by_cis.get(
                request["cis"], dict.fromkeys(records.RECORD_SCHEMA.names)
            ),
        }
        for request in read_rows(awkward_dir, "user_requests")
        if request["route"] == "detail"
    ]
    responses_df = products.requested_product_details(spark, awkward_dir).orderBy(
        "request_id"
    )
    assert [row.asDict(recursive=True) for row in responses_df.collect()] == expected


def test_document_round_trip_preserves_nulls_and_empty_arrays(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "documents")
    exports.write_product_documents(open_catalogue(spark, awkward_dir), path)
    expected = reference_nested_records(awkward_dir)
    assert sorted(
        collect_as_dicts(exports.read_product_documents(spark, path)), key=repr
    ) == sorted(expected, key=repr)

    lines = [
        line
        for part in Path(path).glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    expected_json = json.loads(
        json.dumps(expected, default=lambda ts: ts.isoformat(timespec="microseconds"))
    )
    assert sorted(map(json.loads, lines), key=repr) == sorted(expected_json, key=repr)


def test_product_with_many_child_rows_yields_single_record_response_and_document(
    spark, tmp_path
):
    alerts_df = spark.range(100_001, 0, -1).selectExpr(
        "id",
        "'1' AS cis",
        "'' AS type_info",
        "'' AS lien_html",
        "TIMESTAMP_NTZ '2025-01-01' AS updated_at",
    )
    catalogue = Catalogue.of(
        spark,
        specialites=make_table(spark, "specialites", [{"cis": "1"}]),
        alertes=alerts_df,
    )
    request_df = make_table(
        spark, "user_requests", [{"request_id": 1, "route": "detail", "cis": "1"}]
    )
    exports.write_product_documents(catalogue, str(tmp_path / "documents"))
    documents_df = exports.read_product_documents(spark, str(tmp_path / "documents"))
    for df in (
        records.product_detail(catalogue),
        records.answer_detail_requests(catalogue, request_df),
        documents_df,
    ):
        assert rows(df.selectExpr("alertes.id = sequence(1L, 100001L)")) == [(True,)]


def test_requested_codes_are_pushed_down_to_all_seven_scans(
    spark, awkward_dir, tmp_path
):
    with executed_plans(spark, tmp_path / "log") as plans:
        force_execution(products.requested_product_details(spark, awkward_dir))
    scans = [
        node["metadata"]
        for node in walk_nodes(plans)
        if "In(cis" in node["metadata"].get("PushedFilters", "")
    ]
    assert len({scan["ReadSchema"] for scan in scans}) == 7


def test_forcing_deep_pagination_does_not_change_results(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(search, "SHALLOW_ROWS", 0)
    monkeypatch.setattr(search, "SAMPLE_ROWS", 25)
    assert_matches_statement(spark, products.search_products, awkward_dir)


def test_deep_pagination_sorts_few_rows_despite_common_prefix_and_duplicates(
    spark, monkeypatch
):
    ranges, original = [], search._narrowed
    monkeypatch.setattr(
        search,
        "_narrowed",
        lambda *args: ranges.append(original(*args).collect()) or original(*args),
    )
    name_expr = "concat('PARACETAMOL ', 100000 + IF(id BETWEEN 20000 AND 39999, 20000, id)) AS denomination"
    empty_df = make_table(spark, "specialites", []).drop("denomination")
    products_df = (
        spark.range(60_000)
        .selectExpr(name_expr)
        .unionByName(empty_df, allowMissingColumns=True)
        .select(*PRODUCTS.columns)
    )
    offsets = [5000, 19_995, 30_000, 50_000, 59_995, 70_000]
    requests = [
        {"request_id": offset, "route": "search", "row_offset": offset, "row_limit": 10}
        for offset in offsets
    ]
    pages_df = search.answer_search_requests(
        Catalogue.of(spark, specialites=products_df),
        make_table(spark, "user_requests", requests),
    )
    assert sorted(rows(pages_df.select("request_id", "match_no", "denomination"))) == [
        (
            offset,
            index + 1,
            f"PARACETAMOL {100_000 + (20_000 if 20_000 <= index < 40_000 else index)}",
        )
        for offset in offsets
        for index in range(offset, min(offset + 10, 60_000))
    ]
    assert len(ranges) <= 5 and all(
        row["count"] % 20_000 <= search.SAMPLE_ROWS + 10 for row in ranges[-1]
    )


def test_shallow_and_deep_pages_concatenate_to_full_result(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(search, "SHALLOW_ROWS", 40)
    catalogue = open_catalogue(spark, awkward_dir)
    all_rows = rows(catalogue.products.orderBy(*search.SORT_ORDER))
    pages = [
        rows(search.search_products(catalogue, limit=20, offset=offset))
        for offset in range(0, len(all_rows), 20)
    ]
    assert len(pages) > 3
    assert [row for page in pages for row in page] == all_rows
    assert rows(search.search_products(catalogue, limit=None, offset=3)) == all_rows[3:]
