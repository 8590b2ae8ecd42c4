"""Tests for catalogue cleaning with hand-computed expected results. The mojibake samples are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col, expr, spark_partition_id

from officine import Catalogue, open_catalogue
from officine.functions.text import clean_text
from officine.jobs.cleaning import classify_rows
from officine.plans import audits
from officine.schemas import FEEDS, PACKS
from officine.sources.releases import ReleaseStore
from officine.sources.tables import create_literal_table
from tests.helpers import (
    LARGE_DATA_CONF,
    STORED_AT,
    assert_matches_statement,
    read_rows,
    rows,
    settings,
    write_tables,
)
from tests.plan_log import FULL_PATHS_CONF, executed_plans, walk_nodes, find_scans


def test_clean_text_repairs_mojibake_once_then_maps_cp1252_then_trims(spark):
    def to_mojibake(text):
        return text.encode().decode("latin-1")

    cases = {
        to_mojibake("Santé à"): "Santé à",
        to_mojibake(to_mojibake("©")): to_mojibake("©"),
        to_mojibake("l\x92eau"): "l’eau",
        to_mojibake("é") + "œ": to_mojibake("é") + "œ",
        "é \x85\x81": "é …\x81",
        "\xa0 a \xa0b\t \xa0": "a \xa0b\t",
        to_mojibake("\xa0"): None,
        "": None,
        None: None,
    }
    texts_df = create_literal_table(spark, [(text,) for text in cases], "text string")
    assert dict(rows(texts_df.select("text", clean_text(col("text"))))) == cases


def test_publishes_cleaned_rows_and_quarantines_rejected_rows_unchanged(
    spark, tmp_path
):
    later = datetime(2025, 6, 1)
    data_dir = write_tables(
        tmp_path / "data",
        specialites=[
            {"cis": "1"},
            {"cis": "1 ", "updated_at": later},
            {"cis": "2"},
            {"cis": " 2"},
            {"cis": " "},
            {},
        ],
        presentations=[
            {"cip13": "7", "cis": "1"},
            {"cip13": "7 ", "cis": "9", "updated_at": later},
            {"cis": "1"},
        ],
        alertes=[
            {"id": 10, "cis": "1"},
            {"id": 9, "cis": " 1", "type_info": ""},
            {"id": 11, "cis": "1", "type_info": "x"},
            {"id": 12, "cis": "1", "lien_html": "x"},
            {"id": 13, "cis": "9"},
            {"id": 14, "cis": "9"},
            {"id": 15},
        ],
    )
    assert_matches_statement(
        spark,
        audits.publish_clean_catalogue,
        data_dir,
        output_dir=str(tmp_path / "clean"),
    )
    release_dir = ReleaseStore(spark, str(tmp_path / "clean")).current()

    def read_quarantine(name):
        return {
            row[FEEDS[name].columns[0]]: row["outcome"]
            for row in read_rows(f"{release_dir}/quarantine", name)
        }

    catalogue = open_catalogue(spark, release_dir)
    assert sorted(rows(catalogue.products.select("cis", "updated_at"))) == [
        ("1", later),
        ("2", STORED_AT),
    ]
    assert rows(catalogue.packs.select("cip13", "cis")) == [("7", "1")]
    assert sorted(rows(catalogue.alerts.select("id", "cis"))) == [
        (9, "1"),
        (11, "1"),
        (12, "1"),
    ]
    assert all(
        spark.read.parquet(f"{release_dir}/{name}.parquet").schema == feed.schema
        for name, feed in FEEDS.items()
    )
    assert read_quarantine("specialites") == {
        "1": "repeat",
        "2": "repeat",
        " ": "no_key",
        None: "no_key",
    }
    assert read_quarantine("presentations") == {"7 ": "orphan", None: "no_key"}
    assert read_quarantine("alertes") == {
        10: "repeat",
        13: "orphan",
        14: "orphan",
        15: "no_key",
    }


def test_scans_each_table_once_for_classification_and_once_for_all_outputs(
    spark, awkward_dir, tmp_path
):
    with settings(spark, FULL_PATHS_CONF), executed_plans(
        spark, tmp_path / "log"
    ) as plans:
        assert_matches_statement(spark, audits.publish_clean_catalogue, awkward_dir)
    scan_counts = {
        name: len(find_scans(plans, f"{awkward_dir}/{name}.parquet")) for name in FEEDS
    }
    # Orphan detection needs one extra scan of the product codes.
    assert scan_counts == dict.fromkeys(FEEDS, 2) | {"specialites": 3}
    assert not [
        node
        for node in walk_nodes(plans)
        if node["simpleString"].startswith("Sort [is_kept")
    ]


def test_classifies_rows_with_duplicate_or_null_ids_by_id(spark, tmp_path):
    alerts = [
        (1, "1"),
        (1, "1"),
        (2, "9"),
        (2, "9"),
        (2, " "),
        (3, " 1"),
        (None, "8"),
        (None, None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        specialites=[{"cis": "1"}] * 2,
        alertes=[{"id": key, "cis": cis} for key, cis in alerts],
    )
    result_df = audits.publish_clean_catalogue(spark, data_dir, str(tmp_path / "clean"))
    assert set(rows(result_df.groupBy("table_name", "row_key", "outcome").count())) == {
        ("specialites", "1", "kept", 2),
        ("alertes", "1", "kept", 2),
        ("alertes", "2", "orphan", 4),
        ("alertes", "2", "no_key", 1),
        ("alertes", "3", "repeat", 1),
        ("alertes", None, "kept", 1),
        ("alertes", None, "no_key", 1),
    }
    quarantine_dir = (
        f"{ReleaseStore(spark, str(tmp_path / 'clean')).current()}/quarantine"
    )
    assert {row["cis"] for row in read_rows(quarantine_dir, "alertes")} == {
        "9",
        " ",
        " 1",
        None,
    }
    for name, feed in FEEDS.items():
        assert spark.read.parquet(f"{quarantine_dir}/{name}.parquet").columns == [
            *feed.columns,
            "outcome",
        ]


def test_null_keys_do_not_cause_partition_skew(spark):
    packs_df = spark.range(0, 9000, 1, 3).selectExpr(
        "IF(id % 10 = 0, string(id), NULL) AS cip13", "'1' AS cis"
    )
    with settings(spark, LARGE_DATA_CONF):
        classified_df = classify_rows(
            Catalogue.of(spark, presentations=packs_df.to(PACKS.schema))
        )[PACKS]
        partition_counts = rows(
            classified_df.groupBy(spark_partition_id()).agg(
                expr("count_if(outcome = 'no_key')")
            )
        )
    assert (
        sum(count for _, count in partition_counts) == 8100
        and max(count for _, count in partition_counts) < 3500
    )
