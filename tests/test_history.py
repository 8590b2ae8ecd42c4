"""Tests for change history, recovery and load health against hand-computed results. Malformed lines are synthetic."""

from datetime import datetime
from decimal import Decimal

from officine.plans import audits, history, loads, market
from officine.schemas import ALERTS, COMPOSITIONS, FEEDS, PACKS, PRODUCTS
from tests.helpers import make_archive_tables, make_feed_line, rows, write_tables

MAY, JUNE, JULY, AUGUST = (datetime(2025, month, 1) for month in (5, 6, 7, 8))


def make_delivery(feed, fetched_at, *records, status=200):
    return (
        feed.name,
        fetched_at,
        status,
        [make_feed_line(feed, **record) for record in records],
    )


def test_holder_transfers_detect_sales_and_ignore_encoding_changes(spark, tmp_path):
    mojibake_name = "SANTÉ".encode().decode("latin-1")
    archive_tables = make_archive_tables(
        make_delivery(
            PRODUCTS, MAY, {"cis": "1", "titulaire": mojibake_name}, {"cis": "2"}
        ),
        make_delivery(
            PRODUCTS,
            JUNE,
            {"cis": "1", "titulaire": "SANTÉ"},
            {"cis": "2", "titulaire": mojibake_name},
        ),
    )
    stored_products = [
        {"cis": "1", "titulaire": "SANTÉ"},
        {"cis": "2", "titulaire": "VENDEUR"},
    ]
    data_dir = write_tables(tmp_path, specialites=stored_products, **archive_tables)
    assert rows(history.holder_transfers(spark, data_dir)) == [
        ("VENDEUR", "SANTÉ", 1, JUNE, JUNE)
    ]


def test_versions_track_changes_in_fetch_order_and_stay_open_for_missing_products(
    spark, tmp_path
):
    archive_tables = make_archive_tables(
        make_delivery(
            PRODUCTS,
            MAY,
            {"cis": "1", "titulaire": "A"},
            {"cis": "2"},
            {"titulaire": "no code"},
        ),
        make_delivery(
            PRODUCTS,
            JULY,
            {"cis": "1", "titulaire": "A"},
            {"cis": "2", "denomination": "not versioned"},
        ),
        make_delivery(
            PRODUCTS,
            JUNE,
            {"cis": "1", "titulaire": "overruled"},
            {"cis": "1", "titulaire": "B"},
        ),
        make_delivery(
            PRODUCTS, AUGUST, {"cis": "1", "titulaire": "failed"}, status=503
        ),
    )
    assert sorted(
        rows(
            history.product_version_history(
                spark, write_tables(tmp_path, **archive_tables)
            )
        )
    ) == [
        ("1", 1, None, None, "A", MAY, JUNE),
        ("1", 2, None, None, "B", JUNE, JULY),
        ("1", 3, None, None, "A", JULY, None),
        ("2", 1, None, None, None, MAY, None),
    ]


def test_price_changes_compare_parsed_values_and_skip_unparseable_prices(
    spark, tmp_path
):
    def make_price_delivery(fetched_at, *raw_prices):
        return make_delivery(
            PACKS,
            fetched_at,
            *(
                {"cip13": "P", "prix_sans_honoraires": raw_price}
                for raw_price in raw_prices
            )
        )

    archive_tables = make_archive_tables(
        make_price_delivery(MAY, "1,234,50"),
        make_price_delivery(JUNE, "1234,50"),
        make_price_delivery(JULY, "9,00", "libre"),
        make_price_delivery(AUGUST, "1,00", "34,25"),
    )
    changes = rows(
        history.pack_price_changes(spark, write_tables(tmp_path, **archive_tables))
    )
    assert changes == [
        ("P", 4, AUGUST, Decimal("1234.50"), Decimal("34.25"), Decimal("-1200.25"))
    ]


def test_snapshot_diff_counts_duplicate_rows(spark, tmp_path):
    row_1, row_2 = {"cis": "1"}, {"cis": "2"}
    archive_tables = make_archive_tables(
        make_delivery(ALERTS, JULY, row_2),
        make_delivery(ALERTS, MAY, row_2, row_1, row_1, row_1),
        make_delivery(ALERTS, JUNE),
        make_delivery(COMPOSITIONS, MAY, row_1),
    )
    data_dir = write_tables(
        tmp_path, alertes=[row_1, row_1, row_2 | {"type_info": ""}], **archive_tables
    )
    changes = sorted(rows(history.snapshot_changes(spark, data_dir)))
    assert changes == [
        (1, "alertes", 0, 3, 1),
        (2, "alertes", 2, 1, 2),
        (4, "compositions", 1, 0, 0),
    ]


def test_readers_see_previous_versions_until_interrupted_refresh_completes(
    spark, tmp_path
):
    archive_tables = make_archive_tables(
        make_delivery(PRODUCTS, MAY, {"cis": "1"}, {"cis": "2"}, {}, {}),
        make_delivery(PRODUCTS, JUNE, {"cis": "3"}),
        make_delivery(COMPOSITIONS, MAY, {"cis": "1"}, status=500),
        make_delivery(COMPOSITIONS, JUNE, {"cis": "1"}, {"cis": "1"}),
        make_delivery(ALERTS, MAY, {"cis": "1"}),
    )
    data_dir = write_tables(
        tmp_path,
        specialites=[{"cis": "1"}],
        compositions=[{}] * 3,
        smr=[{}],
        **archive_tables
    )
    expected = {
        "specialites": (1, 4, 4, 1),
        "compositions": (3, 3, 2, 1),
        "alertes": (0, 0, 1, 1),
        "smr": (1, 1, 1, 0),
    }
    actual = {row[0]: row[1:] for row in rows(loads.refresh_resume(spark, data_dir))}
    assert actual == dict.fromkeys(FEEDS, (0, 0, 0, 0)) | expected


def test_load_health_processes_log_chronologically(spark, tmp_path):
    log_entries = [
        ("smr", JUNE, "OK", 20),
        ("smr", JUNE, "ERROR", None),
        ("smr", MAY, "OK", 10),
        ("smr", MAY, "ERROR", None),
        ("smr", JULY, "ok", 30),
        ("asmr", MAY, "ERROR", None),
        ("unknown", MAY, "OK", 1),
    ]
    log = [
        dict(zip(("table_name", "executed_at", "status", "rows_inserted"), row))
        for row in log_entries
    ]
    health_df = audits.load_health(
        spark, write_tables(tmp_path, scrape_log=log, smr=[{}] * 3)
    )
    expected = {"smr": (2, JUNE, 20, 10, 2, 3), "asmr": (0, None, None, None, 1, 0)}
    assert {row[0]: row[1:] for row in rows(health_df)} == dict.fromkeys(
        FEEDS, (0, None, None, None, 0, 0)
    ) | expected


def test_scorecard_and_supply_counts_avoid_join_fan_out(spark, tmp_path):
    holders = {"1": "B", "2": "B", "3": "A", "4": "A", "5": "C", "6": ""}
    marketed_products = [
        {
            "cis": cis,
            "titulaire": holders[cis],
            "etat_commercialisation": "Commercialisée",
        }
        for cis in holders
    ]
    components = [(cis, "X", "SA") for cis in "11234567"] + [
        ("1", "Y", "SA"),
        ("2", "Z", "FT"),
        (None, "Z", "SA"),
    ]
    data_dir = write_tables(
        tmp_path,
        specialites=[
            *marketed_products,
            {"cis": "7", "titulaire": "C"},
            {"titulaire": "D"},
        ],
        compositions=[
            dict(zip(("cis", "code_substance", "nature_composant"), row))
            for row in components
        ],
        presentations=[
            {"cip13": rate, "cis": "1", "taux_remboursement": rate}
            for rate in ("65%", "", None)
        ],
        generiques=[
            {"cis": "1", "id_groupe": "G"},
            {"cis": "2", "id_groupe": "G"},
            {"cis": "3"},
        ],
        alertes=[{"cis": "1"}, {"cis": "1"}, {}],
    )
    assert sorted(rows(market.holder_scorecard(spark, data_dir))) == [
        ("A", 2, 2, 0, 0, 1, 0, 0),
        ("B", 2, 2, 3, 1, 2, 1, 2),
        ("C", 2, 1, 0, 0, 1, 0, 0),
        ("D", 1, 0, 0, 0, 0, 0, 0),
    ]
    supply = sorted(rows(market.substance_supply(spark, data_dir)))
    assert supply == [("X", 5, 3, "A", 0.4, 0.36), ("Y", 1, 1, "B", 1, 1)]
