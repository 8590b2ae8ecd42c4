"""Tests that streaming results do not depend on micro-batch boundaries or on when a crash occurs."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from officine import Archive, Delivery, Store, open_catalogue, refresh
from officine.plans import streams
from officine.plans.sql import read_plan_sql
from officine.schemas import FEEDS, PACKS
from officine.sources.files import Files
from officine.sources.releases import ReleaseStore
from officine.streaming.alert_timeline import read_alert_timeline, track_new_alerts
from officine.streaming.arrivals import write_receipts
from officine.streaming.feed_volume import read_feed_volume, track_feed_volume
from officine.streaming.holder_counts import read_holder_counts, track_holder_counts
from officine.streaming.pack_prices import read_pack_prices, track_pack_prices
from officine.streaming.refresh import refresh_stream
from tests.helpers import (
    make_archive_tables,
    assert_matches_statement,
    assert_same_rows,
    make_feed_line,
    query_rows,
    rows,
    write_tables,
)


@pytest.fixture(scope="module")
def landed(spark, awkward_dir, tmp_path_factory):
    """Land the whole edge-case archive, write its receipts, and return the landing directory and deliveries."""
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    archive = Archive.read(spark, awkward_dir)
    deliveries = archive.land(archive.attempts(), landing_dir)
    write_receipts(spark, landing_dir, deliveries)
    return landing_dir, deliveries


def crash_once(monkeypatch, path_substring, after_writing):
    """Inject a failure when the job commits the first control file whose path contains `path_substring`."""
    original_create_text = Files.create_text

    def failing_create_text(fs, path, text):
        if path_substring not in path or after_writing:
            original_create_text(fs, path, text)
        if path_substring in path:
            monkeypatch.undo()
            raise OSError("the machine went away")

    monkeypatch.setattr(Files, "create_text", failing_create_text)


@pytest.mark.parametrize("waves", [1, 4])
@pytest.mark.parametrize(
    "plan",
    [
        streams.refresh_stream,
        streams.stream_late_pack_files,
        streams.stream_alert_timeline,
        streams.stream_holder_counts,
        streams.stream_feed_volume,
    ],
)
def test_batch_boundaries_do_not_change_the_result(spark, awkward_dir, plan, waves):
    assert_matches_statement(spark, plan, awkward_dir, waves=waves)


def test_stream_matches_batch_load_after_crash_recovery(
    spark, awkward_dir, landed, tmp_path, monkeypatch
):
    landing_dir, deliveries = landed
    batch_store = Store.create(spark, str(tmp_path / "batch"), awkward_dir)
    refresh(batch_store, deliveries)

    stream_root = str(tmp_path / "streamed")
    crash_once(monkeypatch, "/scrape_log/", after_writing=True)
    with pytest.raises(StreamingQueryException):
        refresh_stream(Store.create(spark, stream_root, awkward_dir), landing_dir)
    assert 0 < len(Store(spark, stream_root).entries) < len(deliveries)
    refresh_stream(Store(spark, stream_root), landing_dir)
    for name in (*FEEDS, "scrape_log"):
        assert_same_rows(
            rows(open_catalogue(spark, stream_root)[name]),
            rows(batch_store.catalogue()[name]),
        )

    write_receipts(spark, landing_dir, deliveries)
    assert refresh_stream(Store(spark, stream_root), landing_dir) == []
    assert (
        refresh_stream(
            Store(spark, stream_root), landing_dir, str(tmp_path / "new-checkpoint")
        )
        == []
    )


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize(
    ("plan", "track", "source", "read"),
    [
        (streams.stream_late_pack_files, track_pack_prices, "spark", read_pack_prices),
        (
            streams.stream_alert_timeline,
            track_new_alerts,
            "alerts",
            read_alert_timeline,
        ),
        (
            streams.stream_holder_counts,
            track_holder_counts,
            "products",
            read_holder_counts,
        ),
    ],
)
def test_batch_is_applied_exactly_once_after_crash_during_publish(
    spark,
    awkward_dir,
    landed,
    tmp_path,
    monkeypatch,
    plan,
    track,
    source,
    read,
    after_writing,
):
    track_args = (
        getattr(open_catalogue(spark, awkward_dir), source),
        landed[0],
        str(tmp_path),
    )
    crash_once(monkeypatch, "/published/", after_writing)
    with pytest.raises(StreamingQueryException):
        track(*track_args)
    track(*track_args)
    assert len(ReleaseStore(spark, str(tmp_path)).history()) == 1
    assert_same_rows(
        rows(read(spark, str(tmp_path))), query_rows(awkward_dir, read_plan_sql(plan))
    )


def test_feed_volume_counts_each_line_once_after_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch
):
    archive = Archive.read(spark, awkward_dir)
    lines_dir = str(tmp_path / "lines")
    output_dir = str(tmp_path / "volume")
    archive.lines.repartition(3).write.parquet(lines_dir)
    crash_once(monkeypatch, "/published/000000000001", after_writing=True)
    with pytest.raises(StreamingQueryException):
        track_feed_volume(archive.deliveries, lines_dir, output_dir, files_per_batch=1)
    track_feed_volume(archive.deliveries, lines_dir, output_dir, files_per_batch=1)
    expected = query_rows(awkward_dir, read_plan_sql(streams.stream_feed_volume))
    assert_same_rows(rows(read_feed_volume(spark, output_dir)), expected)


def test_multi_file_archive_is_streamed_incrementally_with_restart(
    spark, awkward_dir, tmp_path
):
    archive = Archive.read(spark, awkward_dir)
    archive.deliveries.write.parquet(f"{tmp_path}/deliveries.parquet")
    archive.lines.repartition(5).write.parquet(f"{tmp_path}/feed_lines.parquet")
    volume_df = streams.stream_feed_volume(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(
        rows(volume_df),
        query_rows(awkward_dir, read_plan_sql(streams.stream_feed_volume)),
    )
    assert len(ReleaseStore(spark, f"{tmp_path}/output/feed_volume").history()) == 2
    assert Files(spark).names(f"{tmp_path}/output/landing") == ["wave-0", "wave-1"]


def test_receipt_stores_fully_qualified_path(spark, tmp_path):
    write_receipts(
        spark,
        str(tmp_path),
        [Delivery(1, "smr", datetime(2025, 1, 1), path="downloads/smr.txt")],
    )
    (receipt,) = (tmp_path / "receipts").glob("*.json")
    assert (
        json.loads(receipt.read_text())["path"]
        == f"file:{Path.cwd()}/downloads/smr.txt"
    )


def test_late_file_is_counted_but_does_not_overwrite_newer_price(spark, tmp_path):
    old_ts = datetime(2020, 1, 1)
    new_ts = datetime(2025, 1, 1)
    archive_tables = make_archive_tables(
        (
            "presentations",
            new_ts,
            200,
            [make_feed_line(PACKS, cip13="13", prix_sans_honoraires="2,00")],
        ),
        (
            "presentations",
            old_ts,
            200,
            [make_feed_line(PACKS, cip13="13", cis="1", prix_sans_honoraires="1,00")]
            * 2,
        ),
    )
    result_df = streams.stream_late_pack_files(
        spark, write_tables(tmp_path, **archive_tables)
    )
    assert rows(result_df) == [("13", None, None, "2,00", new_ts, old_ts, 2)]


def test_holder_counts_start_from_stored_products_without_input_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, specialites=[{"cis": "1", "titulaire": "A"}, {"titulaire": "A"}]
    )
    assert rows(streams.stream_holder_counts(spark, data_dir)) == [("A", 1, 0)]
