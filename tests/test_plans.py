"""Physical-plan properties that keep the jobs cheap at scale: pruned and
filtered scans, no shuffle of raw ticks, no pairwise joins."""

import re

from riskbook.plans import market_risk, signals


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_signal_path_shuffles_only_aggregates(spark, sf001):
    plan = plan_of(signals.first_k_signals(spark, sf001))
    # The tick scans read four columns and push the price filter down.
    assert re.search(r"ReadSchema: struct<ts:timestamp[^,]*,seq:bigint,market:string,trade_price:double>", plan)
    assert "GreaterThan(trade_price,0.0)" in plan
    # No exchange partitions raw ticks by (market, seq): repeats are never removed by a shuffle here.
    assert not re.search(r"hashpartitioning\(market#\d+, seq#\d+", plan)


def test_covariance_has_no_pairwise_join(spark, sf001):
    plan = plan_of(market_risk.covariance_matrix(spark, sf001))
    assert "SortMergeJoin" not in plan.split("FlatMapGroupsInPandas")[0]
    assert "FlatMapGroupsInPandas" in plan


def test_alignment_is_one_grouped_shuffle(spark, sf001):
    plan = plan_of(market_risk.align_backtest(spark, sf001))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert len(re.findall(r"hashpartitioning\(portfolio_id#\d+, date#\d+", plan)) == 1
