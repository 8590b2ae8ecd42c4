"""Tests for cleanup of superseded table versions, landed files and releases, and the data it must retain."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from officine import Archive, Store, clean_up, open_catalogue, refresh
from officine.jobs.cleanup import CleanupResult
from officine.jobs.refresh import write_loads
from officine.plans import loads, streams
from officine.schemas import ALERTS, FEEDS, PACKS, PRODUCTS
from officine.sources import files
from officine.sources.releases import ReleaseStore
from officine.streaming.alert_timeline import read_alert_timeline
from officine.streaming.pack_prices import read_pack_prices
from tests.helpers import (
    make_archive_tables,
    make_feed_line,
    rows,
    settings,
    write_tables,
)
from tests.plan_log import FULL_PATHS_CONF, executed_plans, find_scans

MAY, JUNE, JULY = (datetime(2025, month, 1) for month in (5, 6, 7))
EMPTY_CLEANUP = CleanupResult([], [])


def make_delivery(feed, fetched_at, *codes):
    return (
        feed.name,
        fetched_at,
        200,
        [make_feed_line(feed, cis=code, cip13=code) for code in codes],
    )


def alert_store(spark, tmp_path):
    """Return a store seeded with one alert, an archive of three snapshots, and their separately landed deliveries."""
    archive_tables = make_archive_tables(
        make_delivery(ALERTS, MAY, "a", "b"),
        make_delivery(ALERTS, JUNE, "c"),
        make_delivery(ALERTS, JULY, "d"),
    )
    data_dir = write_tables(
        tmp_path / "data", alertes=[{"cis": "stored"}], **archive_tables
    )
    archive = Archive.read(spark, data_dir)
    landed = [
        archive.land([delivery], str(tmp_path / "landing"))
        for delivery in archive.listing
    ]
    return (
        Store.copy_of(open_catalogue(spark, data_dir), str(tmp_path / "store")),
        archive,
        landed,
    )


def read_visible_alerts(store):
    return rows(
        open_catalogue(store.spark, store.root).alerts.select("id", "cis").orderBy("id")
    )


def test_vacuum_keeps_one_version_per_table_and_deletes_landed_files(spark, tmp_path):
    archive_tables = make_archive_tables(
        make_delivery(PRODUCTS, MAY, "1", "2", None),
        make_delivery(PRODUCTS, JUNE, "2", "3", None),
        make_delivery(ALERTS, JUNE, "1"),
        make_delivery(ALERTS, MAY, "1", "1", "2"),
    )
    log = [
        {"table_name": ALERTS.name, "status": status, "executed_at": MAY}
        for status in ("OK", "ok", "ERROR")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        specialites=[{"cis": "1"}],
        smr=[{"id": 9}],
        scrape_log=log,
        **archive_tables,
    )
    original_files = {path: path.read_bytes() for path in Path(data_dir).iterdir()}

    result = rows(loads.vacuum_replaced_data(spark, data_dir, str(tmp_path / "out")))
    assert {name: metrics for name, *metrics in result} == dict.fromkeys(
        FEEDS, [0, 0, 0, None, 0]
    ) | {
        "specialites": [3, 5, 5, None, 2],
        "alertes": [3, 1, 1, 4, 3],
        "smr": [1, 1, 1, 9, 0],
    }
    assert not [
        path for path in (tmp_path / "out/landing").rglob("*") if path.is_file()
    ]
    assert clean_up(spark, str(tmp_path / "out/store")) == EMPTY_CLEANUP
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == original_files


def test_vacuum_report_scans_each_table_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        **make_archive_tables(make_delivery(ALERTS, MAY, "1", "1", None)),
    )
    with settings(spark, FULL_PATHS_CONF):
        result = loads.vacuum_replaced_data(spark, data_dir, str(tmp_path / "out"))
        with executed_plans(spark, tmp_path / "log") as plans:
            assert ("alertes", 0, 3, 3, 3, 1) in rows(result)
    assert {
        name: len(find_scans(plans, f"/store/{name}")) for name in FEEDS
    } == dict.fromkeys(FEEDS, 1)


def test_undeleted_version_is_counted_on_disk_but_hidden_from_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files.Files, "free", lambda self, path: False)
    stored_tables = {"alertes": [{"id": 7}, {"id": 7}], "smr": [{"id": 9}]}
    data_dir = write_tables(
        tmp_path / "data",
        **stored_tables,
        **make_archive_tables(make_delivery(ALERTS, MAY, "1", "1", None)),
    )
    result = rows(loads.vacuum_replaced_data(spark, data_dir, str(tmp_path / "out")))
    assert {
        ("alertes", 2, 3, 5, 10, 1),
        ("smr", 1, 1, 1, 9, 0),
        ("asmr", 0, 0, 0, None, 0),
    } <= set(result)


def test_refresh_replaces_loaded_snapshot_without_scanning_it(spark, tmp_path):
    store, _, (may, june, july) = alert_store(spark, tmp_path)
    refresh(store, [*may, replace(june[0], http_status=404)])
    with settings(spark, FULL_PATHS_CONF), executed_plans(
        spark, tmp_path / "log"
    ) as plans:
        refresh(Store(spark, store.root), july)
    assert read_visible_alerts(store) == [(4, "d")]
    assert plans and not find_scans(plans, "/store/alertes")


def test_cleanup_retains_uncommitted_loads_pending_files_and_unmanaged_directories(
    spark, tmp_path
):
    store, archive, (may, june, july) = alert_store(spark, tmp_path)
    unmanaged_dir = tmp_path / "store/alertes/version-of-an-analyst"
    unmanaged_dir.mkdir()
    refresh(store, may)
    uncommitted_loads = write_loads(store, june)

    assert clean_up(spark, store.root, keep=1) == EMPTY_CLEANUP
    assert len(clean_up(spark, store.root, archive=archive).freed) == 2
    assert read_visible_alerts(store) == [(2, "a"), (3, "b")]
    store.commit(uncommitted_loads)
    assert read_visible_alerts(store) == [(4, "c")]

    clean_up(spark, store.root, archive=archive)
    refresh(store, july)
    assert read_visible_alerts(store) == [(5, "d")] and unmanaged_dir.exists()


def test_directories_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    store, _, (may, *_) = alert_store(spark, tmp_path)
    (initial_version_dir,) = (tmp_path / "store/alertes").iterdir()
    monkeypatch.setattr(files, "_own_folders", {})
    refresh(store, may)
    assert clean_up(spark, store.root) == CleanupResult([], [str(initial_version_dir)])
    assert not files.Files(spark).free(str(tmp_path)) and initial_version_dir.exists()


def test_cleanup_deletes_superseded_releases_and_retains_incremental_releases(
    spark, tmp_path
):
    archive_tables = make_archive_tables(
        *(
            make_delivery(feed, fetched_at, code)
            for feed in (PACKS, ALERTS)
            for fetched_at, code in ((MAY, "1"), (JUNE, "2"))
        )
    )
    data_dir = write_tables(tmp_path / "data", **archive_tables)
    streams.stream_late_pack_files(spark, data_dir, str(tmp_path / "packs"))
    streams.stream_alert_timeline(spark, data_dir, str(tmp_path / "alerts"))
    prices_dir = str(tmp_path / "packs/pack_prices")
    timeline_dir = str(tmp_path / "alerts/alert_timeline")
    superseded_release, _ = ReleaseStore(spark, prices_dir).history()

    assert clean_up(spark, outputs=[prices_dir, timeline_dir]) == CleanupResult(
        [superseded_release], []
    )
    assert not Path(superseded_release).exists()
    assert (
        read_pack_prices(spark, prices_dir).count()
        == read_alert_timeline(spark, timeline_dir).count()
        == 2
    )
    with pytest.raises(ValueError, match="negative"):
        clean_up(spark, outputs=[prices_dir], keep=-1)
