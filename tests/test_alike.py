"""Jobs that look for alike tickers, customers and records, against plain searches."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabsight.operators.correlation import most_correlated
from tabsight.plans import bills, quotes
from tests.test_models import GOODS, SCALES, current_bills, fences, table

LABS = ["tsh", "t3", "tt4", "t4u", "fti"]


@pytest.mark.parametrize("scale", SCALES)
def test_similar_tickers(spark, data_root, scale):
    wide = table(data_root, scale, "quotes").drop_duplicates(["ticker", "trade_date"]).pivot(index="trade_date", columns="ticker", values="chg_pct")
    r = wide.corr(min_periods=30)
    got = {}
    for row in quotes.similar_tickers(spark, os.path.join(data_root, scale)).collect():
        got.setdefault(row.ticker, {})[row.rank] = row
    for t in wide.columns:
        best = sorted((-round(v, 9), o) for o, v in r[t].drop(t).dropna().items())[:5]
        assert [got[t][i + 1].other_ticker for i in range(len(got.get(t, {})))] == [o for _, o in best]
        for _, o in best:
            row = next(x for x in got[t].values() if x.other_ticker == o)
            assert abs(row.correlation - r[t][o]) < 1e-9 and row.n_dates == (wide[t].notna() & wide[o].notna()).sum()


def test_series_in_blocks_with_constant_and_short_ones(spark, monkeypatch):
    monkeypatch.setattr("tabsight.operators.correlation.BLOCK", 3)
    rng = np.random.default_rng(6)
    x = pd.DataFrame(rng.normal(size=(60, 9)).round(2) * 0.01 + 5, index=pd.date_range("2024-01-01", periods=60), columns=list("abcdefghi"))
    x["c"] = x["a"] * 3
    x.loc[x.index[:50], "d"] = 0.1  # constant wherever e has values
    x.loc[x.index[50:], "e"] = np.nan
    x.loc[x.index[20:], "f"] = np.nan
    rows = x.stack().reset_index().set_axis(["at", "name", "value"], axis=1)
    rows["at"] = rows["at"].dt.date
    found = most_correlated(spark.createDataFrame(rows), "name", "at", "value", 3, 25).collect()
    r = x.corr(min_periods=25)
    r.loc["d", "e"] = r.loc["e", "d"] = np.nan
    want = {(t, i): o for t in x for i, (_, o) in enumerate(sorted((-round(v, 9), o) for o, v in r[t].drop(t).dropna().items())[:3], 1)}
    assert {(row.name, row.rank): row.other for row in found} == want and want["a", 1] == "c"


@pytest.mark.parametrize("scale", SCALES)
def test_customer_segments(spark, data_root, scale):
    full = current_bills(data_root, scale).dropna(subset=GOODS)
    usual = full[np.logical_and.reduce([full[c].between(*fences(full[c])) for c in GOODS])]
    means = usual.groupby("customer_code")[GOODS].mean()
    rows = bills.customer_segments(spark, os.path.join(data_root, scale)).toPandas().set_index("customer_code")
    assert np.allclose(rows.loc[means.index, GOODS], means) and len(rows) == len(means)
    assert (rows.n_bills == usual.groupby("customer_code").size().loc[rows.index]).all()
    x = ((means - means.min()) / (means.max() - means.min())).to_numpy()
    segment = rows.loc[means.index, "segment"].to_numpy()
    centres = np.array([x[segment == s].mean(axis=0) for s in range(1, 5)])
    apart = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (apart.argmin(axis=1) + 1 == segment).mean() >= 0.99
    assert rows.groupby("segment").candies.mean().is_monotonic_increasing
    rng, least = np.random.default_rng(0), np.inf
    for _ in range(30):
        c = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - c) ** 2).sum(axis=2)
            c = np.array([x[near.argmin(axis=1) == s].mean(axis=0) if (near.argmin(axis=1) == s).any() else c[s] for s in range(4)])
        least = min(least, ((x[:, None] - c) ** 2).sum(axis=2).min(axis=1).sum())
    assert apart[np.arange(len(x)), segment - 1].sum() <= 1.05 * least
