"""Tests that approximate aggregations stay within their documented error bounds."""

import bisect

import pytest

from officine import Archive
from officine.plans import audits, market
from officine.plans.sql import prepend_shared_ctes
from officine.reports.feed_checks import approx_feed_coverage
from officine.reports.substances import approx_frequent_substances
from officine.sources.catalogue import Catalogue
from tests.helpers import STORED_AT, query_rows, rows, make_table


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_feed_coverage_is_exact_for_small_counts(spark, data_dir):
    sql = """
        SELECT feed, delivery_id, count(*), count(DISTINCT fields[if(feed = 'generiques', 3, 1)])
        FROM records GROUP BY GROUPING SETS ((feed, delivery_id), (feed))
    """
    estimates = rows(audits.approx_feed_coverage(spark, data_dir))
    assert sorted(estimates, key=repr) == sorted(
        query_rows(data_dir, prepend_shared_ctes(sql)), key=repr
    )


def test_feed_coverage_approximates_large_counts_and_ignores_duplicates(spark):
    deliveries = [
        {
            "delivery_id": key,
            "feed": "alertes",
            "fetched_at": STORED_AT,
            "http_status": 200,
        }
        for key in range(3)
    ]

    def estimate_product_counts(copies, partitions):
        lines_df = spark.range(0, 300_000 * copies, 1, partitions).selectExpr(
            "id AS line_id",
            "id % 3 AS delivery_id",
            "binary(IF(id % 3 = 2, 'NULL', string(id % 300000 div 3 + 50000 * (id % 3)))) AS line_bytes",
        )
        coverage_df = approx_feed_coverage(
            Archive(make_table(spark, "deliveries", deliveries), lines_df)
        )
        return dict(rows(coverage_df.select("delivery_id", "approx_products")))

    baseline = estimate_product_counts(copies=1, partitions=2)
    assert baseline == pytest.approx(
        {0: 100_000, 1: 100_000, 2: 0, None: 150_000}, rel=0.03
    )
    assert estimate_product_counts(copies=2, partitions=7) == baseline


@pytest.mark.parametrize(
    "data_dir", ["large_sample_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_price_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = """
        SELECT taux_remboursement, list(price ORDER BY price) FROM typed_packs
        WHERE price IS NOT NULL AND taux_remboursement IS NOT NULL GROUP BY ALL
    """
    prices = dict(query_rows(data_dir, prepend_shared_ctes(sql)))
    quantiles = sorted(rows(market.approx_price_quantiles(spark, data_dir)))
    assert [row[:2] for row in quantiles] == [
        (rate, p) for rate in sorted(prices) for p in (5, 25, 50, 75, 95)
    ]
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[3]))
    for rate, percentile, count, price in quantiles:
        min_rank = bisect.bisect_left(prices[rate], price) + 1
        max_rank = bisect.bisect_right(prices[rate], price)
        tolerance = 0.002 * count + 1
        assert count == len(prices[rate]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_substances_are_all_found(spark, data_dir):
    counts = dict(
        query_rows(
            data_dir, "SELECT code_substance, count(*) FROM compositions GROUP BY ALL"
        )
    )
    counts = {code: count for code, count in counts.items() if code}
    total = sum(counts.values())
    reported = set(rows(market.approx_frequent_substances(spark, data_dir)))
    assert reported >= {
        (code, count, total) for code, count in counts.items() if count >= total / 100
    }
    assert reported <= {
        (code, count, total) for code, count in counts.items() if count >= total / 200
    }


def test_frequent_substances_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 200 = 1 THEN 'rare' ELSE string(id) END"
    compositions_df = spark.range(1_000_000).selectExpr(
        f"{code_expr} AS code_substance"
    )
    reported = rows(
        approx_frequent_substances(Catalogue.of(spark, compositions=compositions_df))
    )
    assert reported == [("frequent", pytest.approx(10_000, abs=1000), 1_000_000)]
