"""Tests that sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, md5

from tests.builders import list_data_files
from tests.comparing import connect
from tierflow.equivalent_sql import with_shared_views
from tierflow.sketches import queries
from tierflow.sketches.frequent import frequent_blocks
from tierflow.sketches.key_filter import KeyFilter


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def exact(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(statement)).fetchall()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = exact(
        data_dir,
        """SELECT ['month', 'year', '', 'all'][grouping(crash_year, crash_month) + 1],
                  crash_year, crash_month, count(*), count(DISTINCT nullif(crash_record_id, '')),
                  count(DISTINCT street_name || chr(0) || street_no)
           FROM crash_bronze GROUP BY ROLLUP (crash_year, crash_month)""",
    )
    estimates = queries.approx_distinct_records(spark, data_dir).collect()
    assert len(estimates) == len(exact_rows)
    assert {row[:4]: row[4:] for row in estimates} == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact_rows
    }


def test_approx_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact_rows = exact(
        data_dir,
        """SELECT grouping(region) = 1, region,
                  list_sort(list((epoch_us(ingest_date) - epoch_us(t_crash_date)) / 3.6e9))
           FROM curated WHERE day IS NOT NULL GROUP BY ROLLUP (region)""",
    )
    result_rows = queries.approx_delay_quantiles(spark, data_dir).collect()
    estimates = {row[:2]: row[2:] for row in result_rows}
    assert len(estimates) == len(exact_rows)
    for is_overall, region, delays in exact_rows:
        count, *quantiles = estimates[is_overall, region]
        assert count == len(delays)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(delays, estimate) / count <= probability + 0.005
            assert bisect_right(delays, estimate) / count >= probability - 0.005


def assert_frequency_estimates(result_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(row.street, row.block): row.estimated_records for row in result_rows}
    assert estimates and {row.total_records for row in result_rows} == {total}
    assert {
        block for block, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for block, estimate in estimates.items():
        assert (
            exact_counts[block] >= total / 2000 >= abs(estimate - exact_counts[block])
        )


def test_approx_frequent_blocks_are_within_tolerance(spark, data_dir):
    exact_rows = exact(
        data_dir,
        """SELECT street, block, count(*) FROM curated
           WHERE street IS NOT NULL AND i_street_no >= 0 GROUP BY ALL""",
    )
    result_rows = queries.approx_frequent_blocks(spark, data_dir).collect()
    assert_frequency_estimates(result_rows, {row[:2]: row[2] for row in exact_rows})


def test_frequent_blocks_when_cardinality_exceeds_sketch_capacity(spark):
    block_expr = "if(pmod(id, 3) = 0, id div 3 div 400, id + 1000)"
    df = spark.range(0, 300_000, 1, 4).selectExpr(
        "'A B' AS street_name",
        f"string({block_expr} * 100) AS street_no",
        f"{block_expr} AS block",
    )
    exact_counts = {
        ("A B", block): count for block, count in df.groupBy("block").count().collect()
    }
    assert_frequency_estimates(frequent_blocks(df).collect(), exact_counts)


def test_approx_known_keys_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    key_rows = exact(data_dir, "SELECT crash_record_id FROM crash_bronze")
    existing_keys = {key for (key,) in key_rows} - {None}
    result_rows = queries.approx_known_keys(spark, data_dir).collect()
    incoming_keys = {row.crash_record_id for row in result_rows}
    candidate_keys = {row.crash_record_id for row in result_rows if row.maybe_known}
    assert [(len(result_rows),)] == exact(
        data_dir, "SELECT count(*) FROM crash_deliveries"
    )
    assert {row.maybe_known for row in result_rows} == {True, False}
    assert (
        None not in candidate_keys and incoming_keys & existing_keys <= candidate_keys
    )
    assert len(candidate_keys - existing_keys) <= max(
        3, len(incoming_keys - existing_keys) / 100
    )


def test_key_filter_supports_incremental_loads_and_stays_compact(spark, workspace):
    def create_keys_df(start, end):
        return spark.range(start, end).select("id", md5(F.hex("id")).alias("key"))

    key_filter = KeyFilter(spark, workspace.table("filter"))
    for start, end in [(0, 4_000), (4_000, 5_000), (5_000, 50_000)]:
        key_filter.add(create_keys_df(start, end), "key")
    candidates_df = key_filter.screen(create_keys_df(0, 100_000), "key").filter(
        "maybe_known"
    )
    is_known = col("id") < 50_000
    true_positives, false_positives = candidates_df.agg(
        count_if(is_known), count_if(~is_known)
    ).first()

    assert true_positives == 50_000 and false_positives < 100
    assert len(key_filter.store.layout.partitions_of(key_filter.store.read())) == 2
    assert (
        sum(
            path.stat().st_size for path in list_data_files(key_filter.store.location())
        )
        < 50_000 * 32 / 4
    )
