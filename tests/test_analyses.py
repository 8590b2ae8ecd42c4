"""Tests for the analysis queries on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from officine.plans import audits, history
from officine.reports import alerts, generics, substances
from officine.schemas import MARKETED, PRODUCTS, WITHDRAWAL
from tests.helpers import (
    make_archive_tables,
    make_catalogue,
    make_feed_line,
    rows,
    write_tables,
)

MARCH, APRIL, MAY = (datetime(2025, month, 1) for month in (3, 4, 5))


def memberships(**groups):
    """Build generic group membership rows, marking the first member of each group as the originator."""
    return [
        {"id_groupe": group, "cis": cis, "type_generique": "1" if index else "0"}
        for group, members in groups.items()
        for index, cis in enumerate(members)
    ]


def test_equivalent_products_match_on_set_of_substances_and_exact_doses(spark):
    formulas = {
        "a": [("x", "1"), ("y", "2")],
        "b": [("y", "2"), ("x", "1"), ("x", "1")],
        "c": [("x", "2"), ("y", "1")],
        "d": [("x", None)],
        "e": [("x", None)],
        "f": [("x", "")],
        "g": [("x1", ""), ("y", "2")],
    }
    catalogue = make_catalogue(
        spark,
        specialites=[
            {"cis": cis, "etat_commercialisation": MARKETED if cis == "b" else None}
            for cis in formulas
        ],
        compositions=[
            {
                "cis": cis,
                "code_substance": code,
                "dosage": dose,
                "nature_composant": "SA",
            }
            for cis, ingredients in formulas.items()
            for code, dose in ingredients
        ],
    )
    assert sorted(rows(substances.equivalent_products(catalogue))) == [
        ("a", "a", 2, 1),
        ("b", "a", 2, 0),
        ("c", "c", 1, 0),
        ("d", "d", 2, 0),
        ("e", "d", 2, 0),
        ("f", "f", 1, 0),
        ("g", "g", 1, 0),
    ]


def test_price_outliers_differ_from_median_by_more_than_tenfold(spark):
    prices = ["0,99", "1,00", "10,00", "100,00", "100,01", "n/a"]
    catalogue = make_catalogue(
        spark,
        generiques=memberships(G="aa"),
        presentations=[{"cis": "a", "prix_sans_honoraires": price} for price in prices],
    )
    outliers_df = generics.price_outliers(catalogue).select(
        "price", "group_median", "group_packs"
    )
    assert sorted(rows(outliers_df)) == [
        (Decimal("0.99"), 10.0, 5),
        (Decimal("100.01"), 10.0, 5),
    ]


def test_generic_entry_first_year_is_365_days_even_in_leap_year(spark):
    authorisation_dates = {
        "a": "01/01/2020",
        "b": "01/06/2019",
        "c": "31/05/2020",
        "d": "01/06/2020",
        "e": "30/02/2019",
    }
    catalogue = make_catalogue(
        spark,
        generiques=memberships(G="abcde", H="ae", I="eb"),
        specialites=[
            {"cis": cis, "date_amm": date_str}
            for cis, date_str in authorisation_dates.items()
        ],
    )
    assert sorted(rows(generics.generic_entry_delay(catalogue))) == [
        ("G", date(2020, 1, 1), date(2019, 6, 1), -214, 2),
        ("H", date(2020, 1, 1), None, None, 0),
    ]


def test_withdrawal_reach_is_transitive_across_overlapping_groups(spark):
    catalogue = make_catalogue(
        spark,
        generiques=memberships(G="ac", H="bc", I="cd", J="de", K="xy"),
        alertes=[{"cis": cis, "type_info": WITHDRAWAL} for cis in "baz"]
        + [{"cis": "x", "type_info": "Rappel"}],
    )
    assert sorted(rows(alerts.withdrawal_reach(catalogue))) == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("c", 1, "a"),
        ("d", 2, "a"),
        ("e", 3, "a"),
        ("z", 0, "z"),
    ]


def test_flags_consecutive_truncated_deliveries(spark, tmp_path):
    sizes = {MARCH: 5, APRIL: 5, MAY: 8}
    archive = make_archive_tables(
        *(
            ("alertes", fetched_at, 200, [b"1"] * size)
            for fetched_at, size in sizes.items()
        )
    )
    flagged_df = audits.truncated_deliveries(
        spark, write_tables(tmp_path, alertes=[{}] * 10, **archive)
    )
    assert sorted(rows(flagged_df)) == [
        (1, "alertes", MARCH, 5, 10, 0.5),
        (2, "alertes", APRIL, 5, 10, 0.5),
    ]


def test_feed_encoding_check_counts_lines_by_encoding(spark, tmp_path):
    # Synthetic data: the same words in three encodings.
    lines = [
        b"plain",
        "été".encode("latin-1"),
        "l’été".encode(),
        "l’été".encode("cp1252"),
    ]
    data_dir = write_tables(
        tmp_path, **make_archive_tables(("alertes", MARCH, 200, lines))
    )
    assert rows(audits.feed_encoding_check(spark, data_dir)) == [
        (1, "alertes", 4, 3, 1, 1)
    ]


def test_detects_transfer_across_snapshot_with_null_holder(spark, tmp_path):
    holders = {MARCH: None, APRIL: "B", MAY: "A"}
    archive = make_archive_tables(
        *(
            (
                "specialites",
                fetched_at,
                200,
                [make_feed_line(PRODUCTS, cis="1", titulaire=name)],
            )
            for fetched_at, name in holders.items()
        )
    )
    data_dir = write_tables(
        tmp_path, specialites=[{"cis": "1", "titulaire": "A"}], **archive
    )
    transfers_df = history.holder_transfers(spark, data_dir)
    assert sorted(rows(transfers_df)) == [
        ("A", "B", 1, APRIL, APRIL),
        ("B", "A", 1, MAY, MAY),
    ]
