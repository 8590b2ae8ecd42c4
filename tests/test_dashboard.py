"""Tests for the standard reports, using a seven-product catalogue and hand-computed expected results."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from officine.jobs import publish
from officine.reports import (
    alerts,
    authorisations,
    generics,
    holders,
    overview,
    prices,
    records,
    search,
)
from tests.helpers import make_catalogue, rows

MARKETED = "Commercialisée"


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def catalogue(spark):
    return make_catalogue(
        spark,
        specialites=make_rows(
            "cis denomination forme_pharma statut_amm type_amm etat_commercialisation date_amm titulaire",
            (
                "1",
                "ALPHA 10 mg",
                "comprimé",
                "active",
                "nationale",
                MARKETED,
                "15/03/1989",
                "LAB A",
            ),
            (
                "2",
                "alpha 20 mg",
                "comprimé",
                "active",
                "nationale",
                MARKETED,
                "01/01/1990",
                "LAB A",
            ),
            (
                "3",
                "BÉTA 5%",
                "gélule",
                "retirée",
                "nationale",
                "Non commercialisée",
                "31/12/1995",
                "LAB A",
            ),
            (
                "4",
                "béta 50",
                "gélule",
                "active",
                "centralisée",
                MARKETED,
                "99/99/1995",
                "LAB B",
            ),
            (
                "5",
                "GAMMA",
                "sirop",
                None,
                "centralisée",
                "commercialisée",
                "2001-05-17",
                "LAB B",
            ),
            ("6", "DELTA", None, "active", None, MARKETED, None, None),
            ("7", None, "comprimé", "active", "nationale", None, "02/02/1994", ""),
        ),
        presentations=make_rows(
            "cip13 cis taux_remboursement prix_sans_honoraires",
            ("P2", "1", "65%", "7,50"),
            ("P1", "1", "65%", "2,50"),
            ("P3", "2", "65 %", "4,00"),
            ("P4", "3", "100%", "1,234,56"),
            ("P5", "4", "100%", "abc"),
            ("P6", "4", None, "9,00"),
            ("P7", "5", "", "3,00"),
            ("P8", "2", "65%", None),
        ),
        generiques=make_rows(
            "id_groupe libelle_groupe cis",
            ("G1", "alpha", "1"),
            ("G1", "alpha bis", "2"),
            ("G1", "alpha", "4"),
            ("G2", "other", "1"),
            ("G3", "orphan", "99"),
        ),
        alertes=make_rows(
            "cis type_info", ("1", "rappel"), ("99", "rappel"), ("3", None)
        ),
        scrape_log=make_rows(
            "table_name status executed_at",
            ("specialites", "OK", datetime(2024, 1, 1, 7)),
            ("presentations", "OK", datetime(2024, 2, 1, 7, 0, 0, 123456)),
            ("alertes", "ERROR", datetime(2024, 3, 1, 7)),
        ),
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            overview.overview_kpis,
            [(7, 4, 3, 3, 3, 4, datetime(2024, 2, 1, 7, 0, 0, 123456))],
        ),
        (holders.holder_generic_ratio, [("LAB A", 3, 2, 1, 66.7)]),
        (
            holders.holder_generic_split,
            [("Développe des génériques", 2, 3), ("Pas de génériques", 3, 3)],
        ),
        (
            authorisations.authorisations_by_year,
            [("1990", 1), ("1994", 1), ("1995", 2)],
        ),
        (holders.top_holders, [("LAB A", 3), ("LAB B", 2)]),
        (holders.top_holder_history, [("LAB A", "1995", 1), ("LAB B", "1995", 1)]),
        (
            authorisations.authorisations_by_form,
            [("comprimé", 3), ("gélule", 2), ("sirop", 1)],
        ),
        (
            authorisations.authorisations_by_type,
            [
                ("nationale", "active", 3),
                ("centralisée", None, 1),
                ("centralisée", "active", 1),
                ("nationale", "retirée", 1),
            ],
        ),
        (
            prices.reimbursement_breakdown,
            [("65%", 3, 2), ("100%", 2, 2), ("65 %", 1, 1)],
        ),
        (
            prices.price_stats,
            [
                ("100%", 2, 0.62, 0.0, 1.23),
                ("65%", 2, 5.0, 2.5, 7.5),
                ("", 1, 3.0, 3.0, 3.0),
                ("65 %", 1, 4.0, 4.0, 4.0),
            ],
        ),
        (alerts.alerts_by_type, [("rappel", 2)]),
        (
            generics.generic_groups,
            [
                ("G1", "alpha", 3, "LAB A,LAB B"),
                ("G2", "other", 1, "LAB A"),
                ("G3", "orphan", 1, None),
            ],
        ),
    ],
)
def test_report_returns_expected_rows_in_order(catalogue, report, expected):
    assert rows(report(catalogue)) == expected


def test_recent_alerts_keep_orphans(catalogue):
    assert rows(alerts.recent_alerts(catalogue).select("id", "titulaire")) == [
        (3, "LAB A"),
        (2, None),
        (1, "LAB A"),
    ]


@pytest.mark.parametrize(
    ("arguments", "codes"),
    [
        ({}, "7136524"),
        ({"q": "", "statut": "", "etat": "", "titulaire": ""}, "7136524"),
        ({"q": "ALPHA"}, "12"),
        ({"q": "béta"}, "4"),
        ({"q": "5%"}, "34"),
        ({"q": "b_ta"}, "34"),
        ({"q": "%"}, "136524"),
        ({"q": "\\"}, ""),
        ({"q": "' OR 1=1 --"}, ""),
        ({"statut": "active", "etat": MARKETED, "titulaire": "lab"}, "124"),
        ({"statut": "ACTIVE"}, ""),
        ({"limit": 2, "offset": 1}, "13"),
        ({"limit": 0}, ""),
        ({"limit": None, "offset": 2}, "36524"),
        ({"offset": 10**12}, ""),
    ],
)
def test_search(catalogue, arguments, codes):
    assert [
        row.cis for row in search.search_products(catalogue, **arguments).collect()
    ] == list(codes)


def test_product_detail(catalogue):
    (record,) = records.product_detail(catalogue, "1").collect()
    assert record.specialite.denomination == "ALPHA 10 mg"
    assert [pack.cip13 for pack in record.presentations] == ["P1", "P2"]
    assert [membership.id for membership in record.generiques] == [1, 4]
    assert [alert.id for alert in record.alertes] == [1]
    assert record.compositions == record.smr == record.asmr == []
    assert records.product_detail(catalogue, "99").isEmpty()


@pytest.mark.parametrize(
    ("report", "parameter", "maximum"),
    [
        (holders.holder_generic_ratio, "top", 100),
        (holders.top_holders, "top", 30),
        (holders.top_holder_history, "top", 30),
        (authorisations.authorisations_by_form, "top", None),
        (alerts.recent_alerts, "limit", 500),
        (generics.generic_groups, "limit", 200),
        (overview.load_history, "limit", None),
        (search.search_products, "limit", 500),
    ],
)
def test_report_limits_are_applied_and_validated(catalogue, report, parameter, maximum):
    all_rows = rows(report(catalogue, **{parameter: None}))
    assert rows(report(catalogue, **{parameter: maximum or 10**6})) == all_rows
    assert rows(report(catalogue, **{parameter: 1})) == all_rows[:1]
    assert rows(report(catalogue, **{parameter: 0})) == []
    for invalid_limit in [-1, maximum + 1] if maximum else [-1]:
        with pytest.raises(ValueError, match=parameter):
            report(catalogue, **{parameter: invalid_limit})


def test_published_reports_round_trip_and_are_replaced_atomically(
    spark, catalogue, tmp_path, monkeypatch
):
    root = str(tmp_path)
    release_dir = publish.publish_reports(catalogue, root)
    for name, report_df in publish.read_reports(spark, root).items():
        assert rows(report_df) == rows(publish.STANDARD_REPORTS[name](catalogue))
    (part_file,) = Path(release_dir, "generic_groups").glob("part-*")
    assert (
        json.loads(part_file.read_text("utf-8").splitlines()[-1])["laboratoires"]
        is None
    )
    row_counts = dict(rows(publish.count_report_rows(spark, root)))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(publish.STANDARD_REPORTS, "load_history", lambda _: 1 / 0)
        publish.publish_reports(make_catalogue(spark), root)
    assert dict(rows(publish.count_report_rows(spark, root))) == row_counts

    publish.publish_reports(make_catalogue(spark), root)
    assert dict(rows(publish.count_report_rows(spark, root))) == {
        **dict.fromkeys(row_counts, 0),
        "overview_kpis": 1,
    }
