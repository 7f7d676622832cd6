"""The price x holdings join gives the same rows however widely held assets
are split into buckets, and tasks stay small as the tables grow."""

from riskbook.operators import market as mk
from riskbook.session import read_table


def test_bucketed_price_join_matches_unsplit(spark, data_root):
    base = f"{data_root}/sf0.1"
    prices, positions = read_table(spark, base, "prices"), read_table(spark, base, "positions")
    buckets = mk.holder_buckets(mk.holdings(positions), 1).collect()
    assert max(r.n_buckets for r in buckets) > 1
    split = mk.aligned_prices(prices, positions, holders_per_bucket=1)
    whole = mk.aligned_prices(prices, positions, holders_per_bucket=10**9)
    assert split.count() == whole.count() > 0
    assert split.exceptAll(whole).count() == 0


def test_partitions_grow_with_the_holdings(spark):
    prices = spark.sql("SELECT DATE'2024-01-02' AS date, CAST(id AS string) AS asset_id, 1D AS close, 1D AS adj_close FROM range(50)")
    positions = spark.sql("SELECT CAST(id DIV 2 AS string) AS portfolio_id, CAST(id % 50 AS string) AS asset_id, 0.5D AS weight"
                          " FROM range(4000)")
    aligned = mk.aligned_prices(prices, positions)
    assert aligned.rdd.getNumPartitions() >= 40
    assert aligned.count() == 4_000
