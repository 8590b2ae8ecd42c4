"""A small test catalogue in which nearly every value is an edge case.

All data is synthetic, including the malformed markup, garbled text and error pages.
"""

import random
from datetime import datetime

from officine.schemas import COMPOSITIONS, FEEDS, PRODUCTS
from tests.helpers import make_archive_tables

CODES = [f"{number:03d}" for number in range(60)] + [
    "1",
    "01",
    " 001",
    "001 ",
    "",
    "é",
    "NA",
]
TEXTS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    " ",
    '"',
    "l'été",
    "a\\b",
    "\x85\x92\xa0",
    "x\x00y",
    "NULL",
    "nan",
    "😀",
    "￮",
]
PRICES = [
    *(
        "0,00",
        "0,01",
        "0,10",
        "1,00",
        "1,10",
        "2,10",
        "2,50",
        "10,00",
        "10,01",
        "100,00",
        "007,50",
        "1,234,56",
    ),
    *(
        "999999,999,99",
        "1234567,00",
        "1,005",
        "-1,005",
        ",75",
        "1,2e2",
        "1e",
        "+3.",
        "3,10 EUR",
        " 2,50",
        "2,50\n",
    ),
    *("abc", "", " ", "-", "١,٠٠", "\x0b4,00", "1e-9"),
]
SLASHED_DATES = [
    *(
        "01/01/1990",
        "31/12/1989",
        "15/06/1995",
        "14/06/1996",
        "15/06/1996",
        "29/02/2020",
        "01/03/2020",
        "01/01/1900",
    ),
    *(
        "29/02/2021",
        "31/12/1899",
        "99/99/1995",
        "1995",
        "995",
        "2001-05-17",
        "01/01/2999",
        "1/1/2020",
        "00/01/2020",
    ),
    *("01/01/2020 ", "01/01/2020\n", "01/01/٢٠٢٠", ""),
]
COMPACT_DATES = [
    *(
        "20200229",
        "20200301",
        "19950615",
        "19000101",
        "20100505",
        "29990101",
        "20210229",
        "18991231",
        "99999999",
    ),
    *("2020-03-01", "2020031", "20200301\n", ""),
]
GRADES = ["Important", "Faible", "Majeur", "important", "Sans objet", ""]
OPINIONS = [
    "Un gain net et durable.",
    "UN GAIN NET ET DURABLE.",
    "Des preuves fragiles<br>sans suite.",
    "...",
    "",
]
POOLS = {
    "cis": CODES + ["007"] * 25 + ["orphan"],
    "cip13": [f"34{number:03d}" for number in range(150)] + ["", " 34000"],
    "denomination": [
        *(
            "ALPHA 10 mg",
            "alpha 10 mg",
            " ALPHA",
            "BÉTA 5%",
            "béta 50",
            "jour\\nuit",
            "a_b",
            "a😀b",
            "a\nb",
            "a￮b",
        ),
        *("(.*)", "Zed", "al", ""),
    ],
    "forme_pharma": ["comprimé", "Comprimé", "sirop", ""],
    "voies_admin": [
        "orale",
        "orale;orale",
        " orale ; nasale",
        "Orale;;",
        ";",
        "\xa0orale",
        "",
    ],
    "statut_amm": ["active", "Active", "retirée", ""],
    "type_amm": ["nationale", "centralisée", ""],
    "etat_commercialisation": ["Commercialisée"] * 4
    + ["commercialisée", "Commercialisée ", "Non commercialisée", ""],
    "date_amm": SLASHED_DATES[:8] * 2 + SLASHED_DATES,
    "titulaire": [
        *["LABO ÉTÉ"] * 6,
        *["LAB A", "LAB B", " "] * 3,
        *(
            "labo été",
            "LABO-ETE.",
            "LAB AA",
            "ALB A",
            "LABÆA",
            "LAB😀A",
            "A",
            "B",
            "  ",
            "ÿ",
            "LAB A;LAB B",
            "",
            "A,B",
        ),
    ],
    "date_declaration_commercialisation": SLASHED_DATES,
    "taux_remboursement": [
        "65%",
        "65%",
        "65 %",
        "65  %",
        "100%",
        "007%",
        "1000%",
        "65%\n",
        "65%;100%",
        " ",
        "",
    ],
    "prix_sans_honoraires": PRICES[:12] * 3 + PRICES,
    "prix_avec_honoraires": PRICES[:8] + ["", "x"],
    "prix_honoraires": ["1,10", "1,00", "0,00", "", "1.10"],
    "code_substance": ["01"] * 4 + ["1", "02", "03", "04", "05", "06", "é", ""],
    "dosage": ["5 mg"] * 3 + ["5mg", ""],
    "nature_composant": ["SA"] * 6 + ["FT", "sa", "SA "],
    "id_groupe": [str(number) for number in range(1, 45)] + ["9"] * 8 + ["09", ""],
    "type_generique": ["0", "0", "1", "2", "0 ", ""],
    "type_info": ["Retrait du marché", "retrait du marché", ""] + ["Rappel"] * 12,
    "lien_html": [
        *(
            "<a href='/a'>x</a>",
            '<A HREF="/a">',
            "<a href=''>",
            "<a href='/cut",
            "href=\"/open href='/b'",
            "href=/c",
        ),
        *(
            "href = '/d'",
            "href='/e\"f' href='/g'",
            "href='/h\ni'",
            "href=' /a&amp;'",
            "",
        ),
    ],
    "code_dossier_has": ["D-10", "D-11", "D-12", "D-13", "D-14", "D-10 ", ""],
    "date_avis_commission": COMPACT_DATES[:5] + COMPACT_DATES,
    "valeur_smr": GRADES,
    "valeur_asmr": ["I", "V", ""],
    "libelle_smr": OPINIONS,
    "libelle_asmr": OPINIONS,
}
STAMPS = [
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
    datetime(2025, 3, 1, 23, 0, 0, 1),
]
# The last timestamp falls in a daylight saving time gap in the test session's time zone.
FETCH_TIMES = [
    datetime(2025, 5, 31, 23, 59),
    datetime(2025, 6, 1),
    datetime(2025, 6, 9),
    datetime(2025, 9, 28, 2, 30),
]
SEARCHES = [
    "alpha",
    "ALPHA",
    "béta",
    "BÉTA",
    "5%",
    "a_b",
    "\\",
    "r\\n",
    "%",
    "_",
    ".*",
    "(",
    "a%0%g",
    "😀",
    "",
    None,
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def make_record(feed):
        return {
            name: None if rng.random() < 0.08 else rng.choice(POOLS.get(name, TEXTS))
            for name in feed.layout
        }

    def make_stored_rows(feed):
        records = [
            make_record(feed)
            for _ in range(200 if feed.key or feed is COMPOSITIONS else 90)
        ]
        records = [
            row for row in records if feed is not PRODUCTS or row["cis"] != "orphan"
        ]
        records += rng.sample(records, 30)
        if feed.key:
            null_key_rows = [row for row in records if row[feed.key] is None]
            records = null_key_rows + list(
                {
                    row[feed.key]: row for row in records if row[feed.key] is not None
                }.values()
            )
        else:
            records = [
                {**row, "id": row_id}
                for row, row_id in zip(records, rng.sample(range(-50, 900), 230))
            ]
        return [{**row, "updated_at": rng.choice(STAMPS)} for row in records]

    def make_line(row, feed, width_delta):
        fields = [(row[name] or "").replace("\n", "") for name in feed.layout] + [
            "x",
            "",
        ]
        width = len(feed.layout) + width_delta + rng.choice([0] * 12 + [-2, -1, 1])
        text = "\t".join(fields[:width]) + rng.choice(["", "\r"])
        edge_case_lines = [
            b"",
            b"  ",
            b"\r",
            b" \r",
            b"\t\t",
            b"\xa0",
            b"\xef\xbb\xbf007\tx",
            text.encode(),
        ]
        return (
            rng.choice(edge_case_lines)
            if rng.random() < 0.15
            else text.encode("latin-1", "replace")
        )

    def make_delivery(feed):
        width_delta = rng.choice([0, 0, 0, -1, 1])
        lines = [
            make_line(row, feed, width_delta)
            for row in rng.choices(tables[feed.name], k=40)
        ]
        lines += [make_line(make_record(feed), feed, width_delta) for _ in range(40)]
        first_line = b"\t".join([b"007"] * (len(feed.layout) + width_delta))
        lines = rng.choice([[], [b" ", b"\r"], lines] + [[b"", first_line, *lines]] * 6)
        return (
            feed.name,
            rng.choice(FETCH_TIMES),
            rng.choice([200] * 5 + [206, 399, 400, None]),
            lines,
        )

    tables = {name: make_stored_rows(feed) for name, feed in FEEDS.items()}
    deliveries = [make_delivery(feed) for feed in FEEDS.values() for _ in range(5)]
    deliveries.append(("tarifs", datetime(2025, 4, 2), 200, [b"1\t2", b"1\t2\t3"]))
    deliveries.append(("smr", datetime(2025, 8, 2), 503, [b"<html>", b"unavailable"]))
    rng.shuffle(deliveries)
    tables.update(make_archive_tables(*deliveries))
    tables["feed_lines"].append(
        {"line_id": -1, "delivery_id": 999, "line_bytes": b"of\tno\tdelivery"}
    )
    rng.shuffle(tables["feed_lines"])
    tables["scrape_log"] = [
        {
            "table_name": rng.choice([*list(FEEDS)[1:], "tarifs"]),
            "rows_inserted": rng.choice([None, *range(9)]),
            "status": rng.choice(["OK", "ok", "ERROR"]),
            "executed_at": rng.choice(STAMPS),
        }
        for _ in range(60)
    ]
    tables["user_requests"] = [
        {
            "request_id": request_id,
            "route": rng.choice(["search"] * 5 + ["detail", "Search"]),
            "q": rng.choice(SEARCHES),
            "statut": rng.choice([None, None, "", "active"]),
            "etat": rng.choice([None, None, "", "Commercialisée"]),
            "titulaire": rng.choice([None, None, None, "", "lab", "ÉTÉ"]),
            "row_limit": rng.choice([None, None, None, 0, 1, 3, 500, 501, -1]),
            "row_offset": rng.choice([None, None, None, 0, 1, 2, 7, -1, 2**31 - 1]),
            "cis": rng.choice([None, *POOLS["cis"]]),
        }
        for request_id in range(150)
    ]
    return tables
