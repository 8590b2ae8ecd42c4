"""End-to-end CLI tests, from downloaded files to published reports."""

import json
import shutil

import pytest

from officine.cli import main
from officine.schemas import FEEDS
from tests.helpers import make_feed_line


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def write_feed_files(feed_dir, *codes):
    feed_dir.mkdir()
    for feed in FEEDS.values():
        lines = [
            make_feed_line(
                feed, cis=code, cip13=code, denomination=f"THÉ {code}", titulaire="LAB"
            )
            for code in codes
        ]
        (feed_dir / feed.file_name).write_bytes(b"\r\n".join(lines))
    return feed_dir


def test_start_refresh_search_and_publish_catalogue(run, tmp_path):
    store_dir = tmp_path / "store"
    landing_dir = tmp_path / "landing"
    assert [
        row["status"]
        for row in run("start", write_feed_files(tmp_path / "first", "1"), store_dir)
    ] == ["OK"] * 7
    assert run("start", tmp_path / "first", store_dir) == []

    log = run(
        "refresh",
        write_feed_files(tmp_path / "second", "2"),
        store_dir,
        "--fetched-at",
        "2025-02-01T08:00+01:00",
    )
    assert {row["executed_at"] for row in log} == {"2025-02-01T07:00:00.000000"}

    run(
        "announce",
        write_feed_files(tmp_path / "third", "3"),
        landing_dir,
        "--path",
        f"smr={tmp_path}/absent.txt",
    )
    assert [
        row["status"] for row in run("catch-up", landing_dir, store_dir, status=3)
    ].count("OK") == 6
    assert run("catch-up", landing_dir, store_dir) == []

    assert [
        row["cis"] for row in run("search", store_dir, "-q", "thÉ", "--offset", 1)
    ] == ["2", "3"]
    (record,) = run("detail", store_dir, "3")
    assert (
        record["specialite"]["denomination"],
        len(record["alertes"]),
        record["smr"],
    ) == ("THÉ 3", 1, [])
    assert run("run", store_dir, "top_holders", "--set", "top=1") == [
        {"titulaire": "LAB", "nb": 3}
    ]
    assert len(run("publish", store_dir, tmp_path / "reports")) == 14


def test_repeated_announce_loads_only_new_files(run, tmp_path):
    feed_dir = write_feed_files(tmp_path / "files", "1")
    store_dir = tmp_path / "store"
    landing_dir = tmp_path / "landing"
    run("announce", feed_dir, landing_dir)
    run("announce", feed_dir, landing_dir)
    assert [row["status"] for row in run("catch-up", landing_dir, store_dir)] == [
        "OK"
    ] * 7
    (feed_dir / FEEDS["smr"].file_name).write_bytes(b"2\n3\n")
    run("announce", feed_dir, landing_dir)
    assert [
        (row["table_name"], row["rows_inserted"])
        for row in run("catch-up", landing_dir, store_dir)
    ] == [("smr", 2)]


def test_store_is_readable_after_deleting_superseded_versions(run, tmp_path, capsys):
    store_dir = tmp_path / "store"
    for code in "12":
        run("refresh", write_feed_files(tmp_path / code, code), store_dir)
    assert main(["superseded", str(store_dir), "--keep", "0"]) == 0
    for version_dir in capsys.readouterr().out.splitlines():
        shutil.rmtree(version_dir)
    assert len(list(store_dir.glob("*/version-*"))) == 7
    assert [row["cis"] for row in run("search", store_dir)] == ["1", "2"]
    assert run("superseded", store_dir, "--keep", 0) == []


def test_output_option_writes_result_as_parquet(spark, run, awkward_dir, tmp_path):
    assert run("run", awkward_dir, "orphan_audit", "--output", tmp_path / "audit") == []
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 6


@pytest.mark.parametrize(
    ("command", "rest", "message"),
    [
        ("search", ["--limit", "501"], "limit must be at most 500"),
        ("detail", ["orphan"], "unknown product"),
        ("run", ["top_holders", "--set", "size=3"], "it takes: top"),
        ("run", ["top_holders", "--set", "top=many"], "top takes int"),
        ("run", ["top_holders", "--output", "."], "already exists"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, awkward_dir, capsys, command, rest, message
):
    assert main([command, awkward_dir, *rest]) == 1
    assert message in capsys.readouterr().err


def test_plans_are_listed_with_descriptions(capsys):
    assert main(["plans"]) == 0
    assert "seven headline figures" in capsys.readouterr().out
