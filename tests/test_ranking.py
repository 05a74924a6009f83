"""The distributed tie-averaged rank equals a brute-force rank on small built data."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
import pytest

from fundledger.operators import ranking


def _brute(pdf: pd.DataFrame) -> pd.Series:
    ranked = pdf.copy()
    ranked["v"] = ranked["v"].astype(float)
    return ranked.groupby("g")["v"].rank(method="average", ascending=False)


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_rank_matches_brute_force(spark, buckets):
    rnd = random.Random(7)
    rows = []
    for g, size in (("big", 400), ("ties", 50), ("single", 1), ("pair", 2)):
        for i in range(size):
            if g == "ties":
                value = Decimal("5.00")
            else:
                value = Decimal(rnd.choice([rnd.randint(-50, 500), 10, 10, 0])) / Decimal(4)
            rows.append((g, f"{g}-{i}", value))
    rows.append(("big", "no-value", None))
    df = spark.createDataFrame(rows, "g string, k string, v decimal(20,2)")
    got = ranking.descending_rank(df, ["g"], "v", buckets=buckets).toPandas().set_index("k")
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).dropna().set_index("k")
    expected = _brute(pdf)
    for k, rank in expected.items():
        assert got.loc[k, "rank_avg"] == pytest.approx(rank)
        assert got.loc[k, "group_size"] == (pdf["g"] == pdf.loc[k, "g"]).sum()
    assert pd.isna(got.loc["no-value", "rank_avg"])
