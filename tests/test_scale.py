"""Test behaviour that matters on a cluster: physical plans, data skew and shared scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id, upper

from officine import Archive, Catalogue, Delivery, Store, open_catalogue
from officine.jobs.intake import Intake
from officine.operators import joins
from officine.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from officine.operators.loading import replace_snapshot, upsert_by_key
from officine.plans import history, loads, market, steps, streams
from officine.plans.directory import PLANS
from officine.reports import assessments, generics, holders, search
from officine.schemas import ALERTS, COMPOSITIONS, PACKS, PRODUCTS
from officine.sources.scratch import ScratchTable, get_shared_folder
from tests.helpers import (
    STORED_AT,
    make_archive_tables,
    assert_matches_statement,
    make_feed_line,
    query_rows,
    rows,
    settings,
    write_tables,
)
from tests.plan_log import (
    force_execution,
    executed_plans,
    find_upstream_exchange,
    walk_nodes,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_executed_plans_avoid_cross_joins_python_udfs_and_global_windows(
    spark, awkward_dir, tmp_path, name
):
    with executed_plans(spark, tmp_path / "log") as plans:
        force_execution(PLANS[name](spark, awkward_dir))
    assert plans
    for node in walk_nodes(plans):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", node["nodeName"]
        )
        # Streaming plans are exempt because Spark itself exposes each micro-batch as an RDD.
        assert (
            "ExistingRDD" not in node["nodeName"]
            or PLANS[name].__module__ == streams.__name__
        )
        # The window used for row numbering is exempt because it sums only one count per task.
        if node["nodeName"] == "Window" and "sum(_n#" not in node["simpleString"]:
            assert "SinglePartition" not in find_upstream_exchange(node)


@pytest.mark.parametrize(
    ("plan", "feed"),
    [
        (loads.load_products, PRODUCTS),
        (history.snapshot_changes, ALERTS),
        (streams.stream_late_pack_files, PACKS),
    ],
)
def test_shuffle_row_width_is_independent_of_backlog_size(spark, tmp_path, plan, feed):
    def get_max_partial_aggregates(num_deliveries):
        archive = make_archive_tables(
            *[(feed.name, STORED_AT, 200, [make_feed_line(feed, cis="1", cip13="1")])]
            * num_deliveries
        )
        with executed_plans(spark, tmp_path / f"log{num_deliveries}") as plans:
            assert_matches_statement(
                spark, plan, write_tables(tmp_path / str(num_deliveries), **archive)
            )
        return max(node["simpleString"].count("partial_") for node in walk_nodes(plans))

    assert get_max_partial_aggregates(60) == get_max_partial_aggregates(2)


def test_only_latest_successful_snapshot_is_landed(spark, tmp_path, monkeypatch):
    landed, original_land = [], Archive.land
    monkeypatch.setattr(
        Archive,
        "land",
        lambda self, files, folder: landed.extend(files)
        or original_land(self, files, folder),
    )
    archive = make_archive_tables(
        *[(COMPOSITIONS.name, STORED_AT, status, [b"1"]) for status in (200, 200, 404)]
    )
    assert steps.replace_snapshot(spark, write_tables(tmp_path, **archive)).count() == 1
    assert [delivery.delivery_id for delivery in landed] == [2]


def test_backlog_upsert_shuffles_once_and_snapshot_replace_does_not_shuffle(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "feed.txt").write_text("1\ta\tb\n")
    catalogue = open_catalogue(spark, awkward_dir)

    def read_backlog(feed, num_files):
        backlog = [
            Delivery(i, feed.name, STORED_AT, path=str(tmp_path / "feed.txt"))
            for i in range(num_files)
        ]
        return Intake(spark, feed, backlog).records()

    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_executed_plan(
                upsert_by_key(catalogue.products, read_backlog(PRODUCTS, 3), "cis")
            ).count("- Exchange")
            == 1
        )
        assert (
            get_executed_plan(
                replace_snapshot(catalogue.alerts, read_backlog(ALERTS, 1))
            ).count("- Exchange")
            == 0
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    catalogue = open_catalogue(spark, awkward_dir)
    archive = Archive.read(spark, awkward_dir)
    assert "ReadSchema: struct<titulaire:string>" in get_executed_plan(
        holders.top_holders(catalogue)
    )
    assert "EqualTo(statut_amm,active)" in get_executed_plan(
        search.search_products(catalogue, statut="active")
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        search.search_products(catalogue, offset=200)
    )
    assert "In(delivery_id" in get_executed_plan(
        archive.records(PRODUCTS, archive.usable())
    )


def test_large_table_is_written_with_bloom_filter_on_product_code(
    spark, empty_dir, tmp_path
):
    alerts_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id",
        "string(id) AS cis",
        "'' AS type_info",
        "'' AS lien_html",
        "localtimestamp() AS updated_at",
    )
    location = Store.create(spark, str(tmp_path), empty_dir).write(ALERTS, alerts_df)
    metadata = f"parquet_metadata('{tmp_path}/{location}/*.parquet')"
    assert query_rows(
        empty_dir,
        f"SELECT path_in_schema FROM {metadata} WHERE bloom_filter_length > 0",
    ) == [("cis",)]


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark, hot_key):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, string(id % 1000)) AS key"
    )
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **small_partitions_conf}):
        joined_df = (
            lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(expr("sum(id * count)"))
        )
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_salting_spreads_duplicate_rows_across_partitions(spark, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    facts_df = spark.range(0, 60_000, 1, 4).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, string(id)) AS key"
    )
    lookup_df = facts_df.distinct().withColumn("value", upper("key"))
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **no_aqe_conf}):
        joined_df = salted_lookup_join(facts_df, lookup_df, ["key"]).where(
            "value <=> upper(key)"
        )
        rows_per_partition = [
            count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(rows_per_partition) == 60_000 and max(rows_per_partition) < 6000


@pytest.mark.parametrize("plan", [market.price_outliers, market.benefit_at_pack_launch])
def test_salting_does_not_change_results(spark, awkward_dir, monkeypatch, plan):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    assert_matches_statement(spark, plan, awkward_dir)


def test_product_with_many_packs_and_groups_avoids_join_explosion(spark):
    size = 100_000
    catalogue = Catalogue.of(
        spark,
        presentations=spark.range(size).selectExpr(
            "string(id % 2) AS cis", "concat(id % 4, ',00') AS prix_sans_honoraires"
        ),
        generiques=spark.range(size).selectExpr(
            "string(id div 2) AS id_groupe",
            "string(id % 2) AS cis",
            "string(id % 2) AS type_generique",
        ),
    )
    gaps_df = generics.generic_price_gap(catalogue).drop("id_groupe")
    assert rows(gaps_df.groupBy(*gaps_df.columns).count()) == [
        (size // 2, size // 2, 1.0, 2.0, 2.0, size // 2)
    ]


def test_product_with_many_packs_and_assessments_avoids_join_explosion(spark):
    dates_df = spark.range(100_000).selectExpr(
        "id", "'1' AS cis", "date_add(DATE '1950-01-01', int(id % 20000)) AS day"
    )
    catalogue = Catalogue.of(
        spark,
        presentations=dates_df.selectExpr(
            "string(id) AS cip13",
            "cis",
            "'' AS taux_remboursement",
            "date_format(day, 'dd/MM/yyyy') AS date_declaration_commercialisation",
        ),
        smr=dates_df.selectExpr(
            "id",
            "cis",
            "date_format(day, 'yyyyMMdd') AS date_avis_commission",
            "'' AS valeur_smr",
        ),
    )
    launches_df = assessments.benefit_at_pack_launch(catalogue)
    assert (
        launches_df.where("smr_id = 80000 + bigint(cip13) % 20000").count() == 100_000
    )


def test_broadcasts_only_when_row_count_is_known_and_small(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, 10) is not df
    assert (
        broadcast_if_small(df, None)
        is broadcast_if_small(df, MAX_BROADCAST_ROWS + 1)
        is df
    )


def test_scratch_tables_use_shared_folder_and_delete_only_their_own_files(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    table = ScratchTable(spark.range(3), "numbers")
    table.replace(table.rows.selectExpr("id + 1 AS id"))
    assert sorted(rows(table.rows)) == [(1,), (2,), (3,)]
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    table.drop()
    assert set(shared_dir.iterdir()) == existing_paths


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
