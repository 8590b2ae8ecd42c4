"""Tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from officine.functions import text, values
from officine.sources.tables import create_literal_table
from tests.helpers import rows, settings

CASES = {
    values.price: {
        "12,50": Decimal("12.50"),
        "1,234,56": Decimal("1234.56"),
        "999999,999,99": Decimal("999999999.99"),
        "0,00": Decimal(0),
        **dict.fromkeys(
            [
                "12.50",
                "12,5",
                "12,500",
                " 12,50",
                "12,50\n",
                "-1,00",
                ",75",
                "1234567,00",
                "",
                None,
            ]
        ),
    },
    values.lenient_amount: {
        "1,234,56": Decimal("1.234"),
        ",75": Decimal("0.75"),
        "1,2e2": Decimal(120),
        "3,10 EUR": Decimal("3.1"),
        " \t-2,": Decimal(-2),
        "5e": Decimal(5),
        "0,0000005": Decimal("0.000001"),
        "1e999999999": Decimal(10**15),
        "-" + "9" * 60: Decimal(-(10**15)),
        **dict.fromkeys(
            [
                "abc",
                "-",
                ".",
                "\xa01",
                "NaN",
                "Infinity",
                "1e-999999999",
                "0e999999999",
            ],
            Decimal(0),
        ),
    },
    values.rate_pct: {
        "65%": 65,
        "100 %": 100,
        "007%": 7,
        **dict.fromkeys(["65", "65  %", " 65%", "1000%", "65%\n", None]),
    },
    values.year_suffix: {
        "99/99/1995": "1995",
        "1995": "1995",
        **dict.fromkeys(["995", "1995 ", "2001-05-17", None]),
    },
    values.slashed_date: {
        "29/02/2020": date(2020, 2, 29),
        "01/01/1900": date(1900, 1, 1),
        **dict.fromkeys(
            [
                "29/02/1900",
                "31/12/1899",
                "1/1/2020",
                "00/01/2020",
                "01/01/2020\n",
                "2020-01-01",
                None,
            ]
        ),
    },
    values.compact_date: {
        "99991231": date(9999, 12, 31),
        **dict.fromkeys(["20210229", "18991231", "202001011", None]),
    },
    text.name_key: {"Labo. d'Été-2 ": "LABODETE2", "ýÿæß": "Y", "": "", None: None},
    text.words: {"L'ÉTÉ<br>2 < 3 mg.": ["l", "été", "mg"], "": [], None: None},
    text.phrases: {
        "Un gain NET, <b>très</b> bref effet": ["un gain", "gain net", "bref effet"],
        None: None,
    },
    text.link_target: {
        "<a HREF='/a?x=1&amp;y'>": "/a?x=1&amp;y",
        "href=\"/open href='/b'": "/b",
        "href='/c\"d' href='/e'": '/c"d',
        'href=""': "",
        **dict.fromkeys(["href=/f", "href = '/g'", "href='/cut", None]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_parses_strings_with_and_without_ansi_mode(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_literal_table(
            spark, [(value,) for value in CASES[function]], "value string"
        ).repartition(1)
        assert (
            dict(rows(input_df.select("value", function(col("value")))))
            == CASES[function]
        )


def test_ratios_round_exact_halves_away_from_zero(spark):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (1, 3): 0.33,
        (0, 5): 0.0,
        (5 * 10**12 - 1, 10**15): 0.0,
    }
    ratios_df = create_literal_table(spark, cases, "a long, b long").select(
        values.rounded_ratio(col("a"), col("b"), 2)
    )
    assert [ratio for (ratio,) in rows(ratios_df)] == list(cases.values())


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    names_df = create_literal_table(
        spark, [("a" * 30_000,), ("a" * 30_000 + "B",)], "name string"
    )
    is_match = text.contains_pattern(text.lower_ascii(col("name")), "a%" * 40 + "b")
    assert rows(names_df.select(is_match)) == [(False,), (True,)]
