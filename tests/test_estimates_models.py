"""Estimates, samples and models checked against brute force on the tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from incidentlens.plans import queries as jobs
from tests.conftest import data_dir

TRIM = "".join(chr(c) for c in range(0x21))
FIELDS = ["country", "year", "attack_type", "target_industry", "financial_loss", "affected_users",
          "attack_source", "vulnerability", "defense", "resolution_hours"]


def _rows(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir(folder), "incident_rows.parquet"))


def _key(s: pd.Series) -> pd.Series:
    t = s.str.strip(TRIM)
    return t.where(t != "", None)


def _not_header(rows: pd.DataFrame) -> pd.Series:
    return ~rows["country"].str.strip(TRIM).eq("Country")


def _valid_int(s: pd.Series) -> pd.Series:
    t = s.str.strip(TRIM)
    ok = t.str.fullmatch(r"[+-]?[0-9]+").astype("boolean").fillna(False).astype(bool)
    v = pd.to_numeric(t.where(ok), errors="coerce")
    return v.where((v >= -(2**31)) & (v < 2**31))


def _brute_kmeans(folder: str, k: int = 4):
    rows = _rows(folder)
    data = rows[_not_header(rows)]
    c, a = _key(data["country"]), _key(data["attack_type"])
    ok = c.notna() & a.notna()
    mix = pd.crosstab(c[ok], a[ok])
    shares = mix.div(mix.sum(axis=1), axis=0)
    order = sorted(mix.index, key=lambda x: (-mix.loc[x].sum(), x))
    centers = np.array([shares.loc[x].to_numpy() for x in order[:k]], dtype=float)
    x = shares.to_numpy(dtype=float)
    assign = None
    while True:
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            return dict(zip(shares.index, new + 1)), dict(zip(shares.index, np.sqrt(d[np.arange(len(x)), new])))
        assign = new
        for j in range(k):
            if (assign == j).any():
                centers[j] = x[assign == j].mean(axis=0)


def _valid_loss(s: pd.Series) -> pd.Series:
    from decimal import ROUND_HALF_UP, Decimal

    t = s.str.strip(TRIM)
    ok = t.str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?").astype("boolean").fillna(False).astype(bool)
    return t.where(ok).map(lambda v: None if v is None or pd.isna(v) else float(Decimal(v).quantize(Decimal("0.000001"), ROUND_HALF_UP)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_robust_mean_matches_brute_force(spark, folder):
    rows = _rows(folder)
    ok = _not_header(rows) & rows["attack_type"].notna()
    df = pd.DataFrame({"t": _key(rows["attack_type"]).fillna("\0null"), "x": _valid_loss(rows["financial_loss"])})[ok].dropna(subset=["x"])
    expected = {}
    for t, g in df.groupby("t"):
        x = g["x"].to_numpy(dtype=float)
        rounds = 0
        while True:
            m, sd = x.mean(), x.std()
            keep = np.abs(x - m) <= 3 * sd
            if keep.all():
                break
            x = x[keep]
            rounds += 1
        expected[t] = (len(g), len(x), rounds, m, sd)
    result = jobs.robust_mean_loss_by_attack_type(spark, data_dir(folder)).toPandas()
    assert len(result) == len(expected)
    for r in result.itertuples():
        total, kept, rounds, m, sd = expected["\0null" if r.attack_type is None else r.attack_type]
        assert (r.rows_total, r.rows_kept, r.rounds) == (total, kept, rounds)
        assert r.robust_mean == pytest.approx(m, rel=1e-9)
        assert r.robust_stddev == pytest.approx(sd, rel=1e-9, abs=1e-9)
