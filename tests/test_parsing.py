"""Test feed file parsing. The malformed lines are synthetic test data."""

import gzip
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from officine.functions.lines import NULL_TOKENS
from officine.jobs.intake import Intake
from officine.operators.loading import assign_ids
from officine.operators.numbering import number_in_scan_order
from officine.schemas import ALERTS
from officine.sources.archive import Archive
from officine.sources.feeds import Delivery, file_width, read_feed
from tests.helpers import (
    LARGE_DATA_CONF,
    make_archive_tables,
    rows,
    settings,
    write_tables,
)

FETCHED_AT = datetime(2025, 9, 28, 2, 30, 0, 1)


def read_records(spark, path, **kwargs):
    return Intake(
        spark, ALERTS, [Delivery(1, ALERTS.name, FETCHED_AT, path=str(path), **kwargs)]
    ).records()


def parse(spark, directory, content, **kwargs):
    (directory / "feed.txt").write_bytes(content)
    return rows(
        read_records(spark, directory / "feed.txt", **kwargs)
        .orderBy("block", "line_id")
        .select(*ALERTS.layout)
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        pytest.param(
            b'1\tcaf\xe9\t"x\r\n', [("1", "café", '"x')], id="Latin-1 and a lone quote"
        ),
        pytest.param(
            b"1\tcaf\xc3\xa9\t\x85\x92\xa0",
            [("1", "cafÃ©", "\x85\x92\xa0")],
            id="every byte is Latin-1",
        ),
        pytest.param(
            b"007\t a \t1,50\n", [("007", " a ", "1,50")], id="no trimming or typing"
        ),
        pytest.param(b"1\t\tNA\n", [("1", None, None)], id="null tokens"),
        pytest.param(
            b"na\tNA \tNA,NULL\n",
            [("na", "NA ", "NA,NULL")],
            id="near misses of null tokens",
        ),
        pytest.param(
            b"1\ta\tb\n2\tc\n", [("1", "a", "b"), ("2", "c", None)], id="short line"
        ),
        pytest.param(b"1\ta\tb\n2\tc\td\te\n", [("1", "a", "b")], id="wide line"),
        pytest.param(
            b"1\ta\tb\tx\n2\tc\td\ty\n",
            [("1", "a", "b"), ("2", "c", "d")],
            id="wide file",
        ),
        pytest.param(b"1\ta\n2\tc\td\n", [("1", "a", None)], id="narrow first line"),
        pytest.param(
            b"\n1\ta\tb\n  \r\n\t\t\n",
            [("1", "a", "b"), (None, None, None)],
            id="blank lines",
        ),
        pytest.param(
            b"1\ta\rb\tc\r\r\n",
            [("1", "a\rb", "c\r")],
            id="only one final carriage return goes",
        ),
        pytest.param(b"", [], id="empty file"),
        pytest.param(b" \n\r\n", [], id="blank file"),
    ],
)
def test_parses_lines_into_records(spark, tmp_path, content, expected):
    assert parse(spark, tmp_path, content) == expected


def test_parses_all_null_tokens_as_null(spark, tmp_path):
    content = "".join(f"x\t{token}\ty\n" for token in NULL_TOKENS).encode()
    assert parse(spark, tmp_path, content) == [("x", None, "y")] * len(NULL_TOKENS)


def test_supports_custom_encoding(spark, tmp_path):
    assert parse(spark, tmp_path, "1\tcafé\t€".encode(), encoding="UTF-8") == [
        ("1", "café", "€")
    ]


@example_settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                b"\t",
                b"\t",
                b"\n",
                b"\r",
                b" ",
                b"NA",
                b'"',
                b"\xe9",
                b"\xc3",
                b"\0",
                b"a",
            ]
        )
    )
)
def test_parsing_arbitrary_bytes_matches_reference_parser(
    spark, tmp_path_factory, chunks
):
    lines = [
        line.removesuffix("\r")
        for line in b"".join(chunks).decode("latin-1").split("\n")
    ]
    split_lines = [line.split("\t") for line in lines if line.strip(" ")]
    valid_rows = [
        (fields + ["", ""])[:3]
        for fields in split_lines
        if len(fields) <= len(split_lines[0])
    ]
    expected = [
        tuple(None if field in NULL_TOKENS else field for field in fields)
        for fields in valid_rows
    ]
    assert parse(spark, tmp_path_factory.mktemp("bytes"), b"".join(chunks)) == expected


def test_ids_follow_line_order_across_splits_and_part_files(spark, tmp_path):
    input_dir = tmp_path / "a folder [é] 100%"
    input_dir.mkdir()
    for part in range(12):
        numbers = range(part * 2000, (part + 1) * 2000)
        lines = (f"{number}\ta\tb\n\n{number}\tis\ttoo\twide\n" for number in numbers)
        (input_dir / f"part-{part}").write_text("".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        numbered_rows = rows(
            assign_ids(read_records(spark, input_dir), start=10).select("id", "cis")
        )
    assert sorted(numbered_rows) == [
        (number + 11, str(number)) for number in range(24000)
    ]


def test_ingestion_pins_input_splits_without_changing_session_conf(spark, tmp_path):
    (tmp_path / "feed.txt").write_text("1\ta\tb\n" * 5000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        numbered_df = assign_ids(read_records(spark, tmp_path / "feed.txt"), start=0)
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert sorted(rows(spark.range(1).union(numbered_df.select("id")))) == [
        (number,) for number in range(5001)
    ]


def test_numbering_raises_when_input_splits_change(spark, tmp_path):
    (tmp_path / "feed.txt").write_text("1\ta\tb\n" * 5000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        numbered_df = number_in_scan_order(
            read_feed(spark, str(tmp_path / "feed.txt")), ["block"], "id"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        with pytest.raises(Exception, match="input changed"):
            numbered_df.collect()


def test_assign_ids_rejects_shuffled_input(spark, tmp_path):
    (tmp_path / "feed.txt").write_text("1\ta\tb\n" * 50)
    with pytest.raises(ValueError, match="shuffled"):
        assign_ids(read_records(spark, tmp_path / "feed.txt").repartition(3), start=0)


def test_file_width_ignores_leading_blank_lines(spark, tmp_path):
    (tmp_path / "late.txt").write_text("\n" * 9000 + "1\t2\n" + "1\t2\t3\n" * 2000)
    data_dir = write_tables(
        tmp_path / "data",
        **make_archive_tables(
            ("alertes", FETCHED_AT, 200, [b""] * 500 + [b"1\t2", b"1"])
        ),
    )
    with settings(spark, LARGE_DATA_CONF):
        assert file_width(spark, str(tmp_path / "late.txt")) == 2
        assert [
            delivery.file_width for delivery in Archive.read(spark, data_dir).usable()
        ] == [2]


def test_reads_gzip_file(spark, tmp_path):
    (tmp_path / "feed.txt.gz").write_bytes(gzip.compress(b"1\ta\tb\n"))
    assert rows(
        read_records(spark, tmp_path / "feed.txt.gz").select("cis", "updated_at")
    ) == [("1", FETCHED_AT)]


def test_landing_preserves_line_content_and_order(spark, tmp_path):
    non_newline_bytes = bytes(byte for byte in range(256) if byte != 10)
    content = [b"\xef\xbb\xbf%d" % number for number in range(300)] + [
        b"",
        non_newline_bytes,
        b" ",
    ]
    tables = make_archive_tables(
        ("alertes", FETCHED_AT, 200, content),
        ("smr", FETCHED_AT, 200, content),
        ("smr", FETCHED_AT, 500, [b"x"]),
    )
    tables["feed_lines"].reverse()
    archive = Archive.read(spark, write_tables(tmp_path / "data", **tables))
    with settings(spark, LARGE_DATA_CONF):
        *landed, failed = archive.land(archive.listing, str(tmp_path / "landing"))
    assert failed.path is None
    for delivery in landed:
        lines_df = read_feed(spark, delivery.path)
        assert len(lines_df.inputFiles()) > 1
        sorted_rows = lines_df.orderBy("block", "line_id").collect()
        assert [
            "\t".join(row.fields).encode("latin-1") for row in sorted_rows
        ] == content
