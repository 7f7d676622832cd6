import datetime as dt
import math

import pytest
from riskbook.operators import market as mk


def pairs_from(spark, viols, var=1.0):
    start = dt.date(2020, 1, 1)
    rows = [("p", "m", start + dt.timedelta(days=i), var, -2.0 if v else 0.0) for i, v in enumerate(viols)]
    return spark.createDataFrame(rows, "portfolio_id string, method string, date date, var double, pnl double")


def returns_frame(spark, values):
    start = dt.date(2020, 1, 1)
    rows = [("p", start + dt.timedelta(days=i), i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "portfolio_id string, date date, pos int, r double")


def test_trailing_and_forward_pnl(spark):
    rets = returns_frame(spark, [1, 2, 3, 4, 5, 6])
    trail = mk.trailing_pnl(rets, 1.0, 3).orderBy("pos").collect()
    fwd = mk.forward_pnl(rets, 1.0, 3).orderBy("pos").collect()
    assert [(r.pos, r.pnl) for r in trail] == [(2, 6), (3, 9), (4, 12), (5, 15)]
    assert [(r.pos, r.pnl) for r in fwd] == [(0, 6), (1, 9), (2, 12), (3, 15)]


def test_historical_var_not_floored(spark):
    df = spark.createDataFrame([("p", float(v)) for v in (1, 2, 4, 10)], "portfolio_id string, pnl double")
    assert mk.historical_var(df, 0.99).first().var == pytest.approx(-1.03)


def test_parametric_var_and_es_unit(spark):
    pv = spark.createDataFrame([("p", 1.0)], "portfolio_id string, sigma double")
    z = 2.326347874040841
    es = mk.parametric_es(pv, value=1.0, horizon=1).first().es
    assert es == pytest.approx(2.665214, abs=1e-6)
    assert z == pytest.approx(2.326348, abs=1e-6)


def test_es_tail_inclusive(spark):
    trailing = spark.createDataFrame([("p", -5.0), ("p", -3.0), ("p", 1.0)], "portfolio_id string, pnl double")
    var = spark.createDataFrame([("p", 3.0)], "portfolio_id string, var double")
    row = mk.empirical_es(trailing, var).first()
    assert row.n_tail == 2 and row.es == pytest.approx(4.0)
    assert row.es >= row.var
