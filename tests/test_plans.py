"""Physical plans: filters and columns reach the scan, the weather side is
broadcast, and no row ever leaves the JVM for Python."""

import pytest

from tabular_insights.plans import flights, media


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flown_filter_is_pushed_to_the_scan(spark, root):
    p = plan(flights.run_load_flights(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(CANCELLED), EqualTo(CANCELLED,0.0)]" in p


def test_label_rates_read_only_three_columns(spark, root):
    p = plan(flights.run_delay_label_rates(spark, f"{root}/sf0.001"))
    assert "ReadSchema: struct<MONTH:int,DEP_DELAY:double,CANCELLED:double>" in p


def test_weather_is_broadcast_not_shuffled(spark, root):
    p = plan(flights.run_delay_examples(spark, f"{root}/sf0.001"))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_shares_use_aggregates_not_windows(spark, root):
    p = plan(media.run_media_income_shares(spark, f"{root}/sf0.001"))
    assert "Window" not in p
    assert "HashAggregate" in p


def test_cohort_filters_reach_the_scan(spark, root):
    p = plan(media.run_normalized_share_matrix(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(period), Or(IsNull(transferType),Not(EqualTo(transferType,31))), Or(StringContains(org" in p
