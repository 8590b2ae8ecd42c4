"""Test loading feed files into a store."""

import gzip
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from officine import Delivery, Store, open_catalogue, refresh, refresh_all
from officine.jobs.refresh import RefreshFailed
from officine.plans import loads
from officine.schemas import ALERTS, CATALOGUE_SCHEMAS, FEEDS, PACKS, PRODUCTS
from officine.sources.store import ConcurrentLoadError
from tests.helpers import (
    STORED_AT,
    make_archive_tables,
    assert_matches_statement,
    make_feed_line,
    rows,
    settings,
    make_table,
    write_tables,
)
from tests.plan_log import FULL_PATHS_CONF, executed_plans, find_scans

FIRST, SECOND, THIRD = (datetime(2025, month, 1, 7, 0, 0, 500) for month in (2, 3, 4))


@pytest.fixture
def store(spark, tmp_path, empty_dir):
    return Store.create(spark, str(tmp_path / "store"), empty_dir)


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(feed, fetched_at, *records):
        path = tmp_path / f"{feed.name}-{fetched_at:%m}.txt"
        path.write_bytes(
            b"\n".join(make_feed_line(feed, **record) for record in records)
        )
        return Delivery(None, feed.name, fetched_at, path=str(path))

    return write_delivery


@pytest.fixture
def feed_dir(tmp_path):
    directory = tmp_path / "feeds"
    directory.mkdir()
    for feed in FEEDS.values():
        (directory / feed.file_name).write_bytes(
            make_feed_line(feed, cis="1", cip13="11")
        )
    return directory


def reopen_catalogue(store):
    return open_catalogue(store.spark, store.root)


def test_new_store_has_empty_tables_with_expected_schemas(spark, tmp_path):
    catalogue = Store.create(spark, str(tmp_path)).catalogue()
    for name, schema in CATALOGUE_SCHEMAS.items():
        assert (
            spark.read.parquet(f"{tmp_path}/{name}.parquet").schema
            == catalogue[name].schema
            == schema
        )
        assert catalogue[name].isEmpty()


def test_upsert_overwrites_matched_rows_and_keeps_unmatched_rows(store, deliver):
    refresh(
        store,
        [
            deliver(
                PRODUCTS,
                FIRST,
                {"cis": "1", "titulaire": "A"},
                {"cis": "2", "titulaire": "A"},
            )
        ],
    )
    refresh(
        store, [deliver(PRODUCTS, SECOND, {"cis": "2"}, {"cis": "3", "titulaire": "B"})]
    )
    assert sorted(
        rows(reopen_catalogue(store).products.select("cis", "titulaire", "updated_at"))
    ) == [
        ("1", "A", FIRST),
        ("2", None, SECOND),
        ("3", "B", SECOND),
    ]


def test_upsert_keeps_last_record_per_key_and_log_counts_duplicates(store, deliver):
    refresh(
        store,
        [
            deliver(
                PRODUCTS,
                FIRST,
                {"cis": "1", "titulaire": "Z"},
                {"cis": "1", "titulaire": "A"},
            )
        ],
    )
    assert rows(reopen_catalogue(store).products.select("titulaire")) == [("A",)]
    assert rows(reopen_catalogue(store).log) == [
        (1, "specialites", 2, "OK", None, FIRST)
    ]


def test_reload_is_idempotent_except_for_null_keys(store, deliver):
    delivery = deliver(
        PRODUCTS, FIRST, {"cis": "1"}, {"titulaire": "A"}, {"titulaire": "A"}
    )
    refresh(store, [delivery])
    keyed_rows = rows(store.catalogue().products.filter("cis IS NOT NULL"))
    assert refresh(store, [delivery]) == []
    refresh(store, [delivery], reload=True)
    assert rows(store.catalogue().products.filter("cis IS NOT NULL")) == keyed_rows
    assert store.catalogue().products.filter("cis IS NULL").count() == 4


def test_loads_all_packs_of_product_with_correct_column_mapping(store, deliver):
    packs = [
        {"cis": "1", "cip7": "7", "cip13": "131"},
        {"cis": "1", "cip7": "7", "cip13": "132"},
    ]
    refresh(store, [deliver(PACKS, FIRST, *packs)])
    loaded_df = store.catalogue().packs.select("cip13", "cis", "cip7")
    assert sorted(rows(loaded_df)) == [("131", "1", "7"), ("132", "1", "7")]


def test_snapshot_replaces_all_rows_without_reusing_ids(store, deliver):
    refresh(store, [deliver(ALERTS, FIRST, {"cis": "1"}, {"cis": "2"}, {"cis": "3"})])
    refresh(store, [deliver(ALERTS, SECOND, {"cis": "9"}, {"cis": "9"})])
    loaded_df = store.catalogue().alerts.select("id", "cis", "updated_at")
    assert sorted(rows(loaded_df)) == [(4, "9", SECOND), (5, "9", SECOND)]


@pytest.mark.parametrize("feed", [PRODUCTS, ALERTS], ids=lambda feed: feed.name)
def test_batched_backlog_matches_sequential_loads(
    spark, store, deliver, tmp_path, empty_dir, feed
):
    backlog = [
        deliver(feed, FIRST, {"cis": "1"}, {"cis": "2"}, {}),
        deliver(feed, SECOND),
        deliver(feed, THIRD, {"cis": "2"}, {"cis": "3"}, {"cis": "3"}, {}),
    ]
    sequential_store = Store.create(spark, str(tmp_path / "other"), empty_dir)
    for delivery in backlog:
        refresh(sequential_store, [delivery])
    refresh(store, reversed(backlog))

    def get_store_state(loaded_store):
        log = [replace(entry, location=None) for entry in loaded_store.entries]
        return log, sorted(map(repr, rows(loaded_store.catalogue()[feed.name])))

    assert get_store_state(store) == get_store_state(sequential_store)


def test_upsert_scans_each_file_once_and_counts_null_and_duplicate_keys(
    spark, store, tmp_path
):
    backlog = []
    for fetched_at, content in (
        (FIRST, "1\ta\n1\ta\n\ta\n\n2\ta\ttoo wide\n"),
        (SECOND, "1\n\t\nNA\tb\n \n3\tb\n"),
    ):
        (tmp_path / f"fetched-{fetched_at:%m}.txt").write_text(content)
        backlog.append(
            Delivery(
                None,
                PRODUCTS.name,
                fetched_at,
                path=f"{tmp_path}/fetched-{fetched_at:%m}.txt",
                file_width=2,
            )
        )
    with settings(spark, FULL_PATHS_CONF), executed_plans(
        spark, tmp_path / "log"
    ) as plans:
        new_entries = refresh(store, backlog)
    assert [(entry.rows_inserted, entry.table_rows) for entry in new_entries] == [
        (3, 2),
        (4, 5),
    ]
    assert len(find_scans(plans, "/fetched-")) == 2


def test_records_recomputed_after_shuffle_loss_are_counted_once(
    spark, store, deliver, monkeypatch
):
    def recompute_after_shuffle_loss(_, feed, df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.finalPhysicalPlan()
        spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            "driver"
        )
        df.collect()
        return f"{feed.name}/unwritten"

    monkeypatch.setattr(Store, "write", recompute_after_shuffle_loss)
    new_entries = refresh(
        store,
        [
            deliver(PRODUCTS, FIRST, {"cis": "1"}, {"cis": "1"}, {}),
            deliver(PRODUCTS, SECOND, {}),
        ],
    )
    assert [(entry.rows_inserted, entry.table_rows) for entry in new_entries] == [
        (3, 2),
        (1, 3),
    ]


def test_snapshot_scans_id_offsets_once(spark, store, deliver, tmp_path):
    with settings(spark, FULL_PATHS_CONF), executed_plans(
        spark, tmp_path / "log"
    ) as plans:
        refresh(store, [deliver(ALERTS, FIRST, {"cis": "1"}, {"cis": "1"}, {})])
    assert sorted(rows(store.catalogue().alerts.select("id", "cis"))) == [
        (1, "1"),
        (2, "1"),
        (3, None),
    ]
    assert len(find_scans(plans, "/shifts-")) == 1


def test_missing_and_empty_files_log_errors_and_leave_tables_unchanged(
    spark, feed_dir, tmp_path
):
    root = str(tmp_path / "store")
    refresh_all(spark, str(feed_dir), root, fetched_at=FIRST)
    (feed_dir / ALERTS.file_name).write_bytes(b" \n")
    log_df = refresh_all(
        spark,
        str(feed_dir),
        root,
        paths={"smr": str(tmp_path / "absent.txt")},
        fetched_at=SECOND,
    )
    assert [row.id for row in log_df.collect()] == list(range(8, 15))
    assert rows(
        log_df.filter("status = 'ERROR'").select(
            "table_name", "rows_inserted", "message"
        )
    ) == [
        ("alertes", None, "file has no records"),
        ("smr", None, f"file not found: {tmp_path}/absent.txt"),
    ]
    catalogue = open_catalogue(spark, root)
    updated_at_by_table = {name: catalogue[name].first().updated_at for name in FEEDS}
    assert updated_at_by_table == {
        name: FIRST if name in ("alertes", "smr") else SECOND for name in FEEDS
    }


def test_corrupt_feed_raises_after_other_feeds_commit_and_can_be_retried(
    spark, feed_dir, tmp_path
):
    root = str(tmp_path / "store")
    packs_path = tmp_path / "packs.gz"
    # Simulate a corrupt download: a .gz file that is not valid gzip.
    packs_path.write_bytes(b"this is not gzip")
    with pytest.raises(RefreshFailed, match="presentations"):
        refresh_all(
            spark,
            str(feed_dir),
            root,
            paths={"presentations": str(packs_path)},
            fetched_at=FIRST,
        )
    assert [entry.status for entry in Store(spark, root).entries] == [
        "OK",
        "ERROR",
        *["OK"] * 5,
    ]
    assert open_catalogue(spark, root).packs.isEmpty()

    packs_path.write_bytes(gzip.compress(make_feed_line(PACKS, cip13="13")))
    log_df = refresh_all(
        spark,
        str(feed_dir),
        root,
        paths={"presentations": str(packs_path)},
        fetched_at=FIRST,
    )
    assert rows(log_df.select("id", "table_name", "status")) == [
        (8, "presentations", "OK")
    ]


def test_initial_load_runs_once_with_utc_timestamp(spark, feed_dir, tmp_path):
    first, second = (
        refresh_all(spark, str(feed_dir), str(tmp_path / "store"), only_if_empty=True)
        for _ in range(2)
    )
    assert (first.count(), second.count()) == (7, 0)
    assert datetime.now(timezone.utc) - first.first().executed_at.replace(
        tzinfo=timezone.utc
    ) < timedelta(minutes=10)


def test_initial_load_reruns_while_products_table_is_empty(spark, tmp_path):
    archive = make_archive_tables(
        ("specialites", FIRST, 503, []),
        (
            "presentations",
            FIRST,
            200,
            [make_feed_line(PACKS, cip13="13"), make_feed_line(PACKS, cis="1")],
        ),
    )
    assert_matches_statement(
        spark, loads.first_run_load, write_tables(tmp_path, **archive)
    )


def test_interrupted_load_is_not_committed_and_completes_on_rerun(store, deliver):
    deliveries = [deliver(PRODUCTS, FIRST, {}), deliver(ALERTS, FIRST, {"cis": "1"})]

    def interrupt_alerts_load(load):
        if load.feed is ALERTS:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        refresh(store, deliveries, approve=interrupt_alerts_load)
    orphaned_versions = store.unused_versions()
    assert len(orphaned_versions) == 1
    assert (
        reopen_catalogue(store).products.count(),
        reopen_catalogue(store).alerts.count(),
    ) == (1, 0)

    reopened_store = Store(store.spark, store.root)
    assert [entry.table_name for entry in refresh(reopened_store, deliveries)] == [
        "alertes"
    ]
    assert (
        reopen_catalogue(store).products.count(),
        reopen_catalogue(store).alerts.count(),
    ) == (1, 1)
    assert reopened_store.unused_versions() == orphaned_versions


def test_superseded_versions_excludes_current_retained_and_uncommitted(store, deliver):
    entries = [
        refresh(store, [deliver(ALERTS, fetched_at, {"cis": "1"})])[0]
        for fetched_at in (FIRST, SECOND, THIRD)
    ]
    store.write(ALERTS, store.catalogue().alerts)
    first_path, second_path, _ = (f"{store.root}/{entry.location}" for entry in entries)
    assert [store.superseded_versions(keep) for keep in range(3)] == [
        [first_path, second_path],
        [first_path],
        [],
    ]


def test_open_catalogue_is_isolated_from_later_loads(store, deliver):
    refresh(store, [deliver(ALERTS, FIRST, {"cis": "1"})])
    catalogue = store.catalogue()
    refresh(store, [deliver(ALERTS, SECOND, {"cis": "2"})])
    assert (catalogue.alerts.first().cis, catalogue.log.count()) == ("1", 1)


def test_second_concurrent_writer_is_rejected(store, deliver):
    stale_store = Store(store.spark, store.root)
    refresh(store, [deliver(PRODUCTS, FIRST, {"cis": "1"})])
    with pytest.raises(ConcurrentLoadError):
        refresh(stale_store, [deliver(PRODUCTS, SECOND, {"cis": "2"})])
    assert rows(reopen_catalogue(store).products.select("cis")) == [("1",)]


def test_store_continues_id_sequences_from_seed(spark, tmp_path, deliver):
    log = [
        {"id": 41, "table_name": "alertes", "status": "OK", "executed_at": STORED_AT}
    ]
    seed_dir = write_tables(
        tmp_path / "seed", alertes=[{"id": 70, "cis": "old"}], scrape_log=log
    )
    store = Store.create(spark, str(tmp_path / "store"), seed_dir)
    refresh(store, [deliver(ALERTS, FIRST, {"cis": "new"})])
    assert rows(store.catalogue().alerts.select("id", "cis")) == [(71, "new")]
    assert sorted(rows(store.catalogue().log.select("id"))) == [(41,), (42,)]
    assert rows(open_catalogue(spark, seed_dir).alerts.select("id", "cis")) == [
        (70, "old")
    ]


def test_creating_store_in_place_preserves_existing_tables(spark, tmp_path, deliver):
    root = str(tmp_path / "tables")
    make_table(spark, "specialites", [{"cis": "old"}]).write.parquet(
        f"{root}/specialites.parquet"
    )
    refresh(Store.create(spark, root), [deliver(PRODUCTS, FIRST, {"cis": "new"})])
    catalogue = open_catalogue(spark, root)
    assert sorted(rows(catalogue.products.select("cis"))) == [("new",), ("old",)]
    assert catalogue.packs.isEmpty()
    with pytest.raises(ValueError, match="itself a store"):
        Store.create(spark, str(tmp_path / "other"), seed_dir=root)


def test_path_override_for_unknown_feed_is_rejected(spark, feed_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown feed: tarifs"):
        refresh_all(
            spark, str(feed_dir), str(tmp_path / "store"), paths={"tarifs": "x"}
        )


def test_refresh_leaves_session_conf_unchanged(spark, store, deliver):
    original_conf = dict(spark.conf.getAll)
    refresh(store, [deliver(ALERTS, FIRST, {"cis": "1"})])
    assert dict(spark.conf.getAll) == original_conf
