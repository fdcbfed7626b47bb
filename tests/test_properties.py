"""Property tests: features equal a brute-force computation, whatever the partitioning."""

import datetime as dt
import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandcast.plans.features import build_features
from demandcast.schemas import MONTHLY_SALES

MONTHS = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(30)]

row = st.tuples(
    st.sampled_from(MONTHS),
    st.sampled_from([150, 151]),
    st.sampled_from([311, 312, None]),
    st.just(1),
    st.sampled_from([7, 8]),
    st.sampled_from(["tea", "Tea", None]),
    st.one_of(st.none(), st.sampled_from([-2.0, -1.0, 0.0, 1.0, 2.5, 7.0, 40.0])),
    st.one_of(st.none(), st.sampled_from([1.0, 1.5, 9.99])),
)


def log1p(x):
    return math.log1p(x) if x is not None and x > -1 else None


def brute_force(rows):
    """Lags and trailing means computed row by row in plain Python."""
    series = defaultdict(list)
    out = []
    for r in rows:
        d, comp, wh, br, pid, name, q, p = r
        key = (comp, f"{pid}_{name}" if name is not None else None, br, wh)
        series[key].append(r)
    for key, items in series.items():
        # Order by date, then quantity, then price, nulls first.
        items.sort(key=lambda r: (r[0], r[6] is not None, r[6] or 0, r[7] is not None, r[7] or 0))
        logs = [log1p(r[6]) for r in items]
        masked = any(k is None for k in key)
        for i, r in enumerate(items):
            feats = {}
            for k in (1, 3, 6):
                feats[f"lag_{k}"] = None if masked or i - k < 0 else logs[i - k]
            for n in (3, 6, 12):
                window = [v for v in logs[max(0, i - n):i] if v is not None]
                feats[f"roll_{n}"] = None if masked or not window else sum(window) / len(window)
            out.append((r, feats))
    return out


def _key(values):
    return tuple(None if v is None else round(v, 9) if isinstance(v, float) else v for v in values)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 5))
def test_features_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, MONTHLY_SALES).repartition(parts)
    got = build_features(df, inference=True).collect()
    names = ["lag_1", "lag_3", "lag_6", "roll_3", "roll_6", "roll_12"]
    got_keys = Counter(_key(list(r[c] for c in ("CreateDate", "IdCompany", "IdWarehouse", "IdBranchCompany",
                                                 "IdProduct", "NameProduct", "Quantity", "UnitPrice"))
                            + [r[n] for n in names]) for r in got)
    want_keys = Counter(_key(list(r) + [f[n] for n in names]) for r, f in brute_force(rows))
    assert got_keys == want_keys


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=2, max_size=30), st.integers(0, 10_000),
       st.sampled_from([0.0, 3.0, 1000.0, None]))
def test_own_quantity_never_moves_own_features(spark, rows, pick, new_qty):
    # Keep the rows whose (series, month) is unique, then change one of them.
    def series_month(r):
        return (r[1], r[4], r[5], r[3], r[2], r[0])
    counts = Counter(series_month(r) for r in rows)
    alone = [i for i, r in enumerate(rows) if counts[series_month(r)] == 1]
    if not alone:
        return
    i = alone[pick % len(alone)]
    changed = list(rows)
    changed[i] = rows[i][:6] + (new_qty,) + rows[i][7:]
    names = ["lag_1", "lag_3", "lag_6", "roll_3", "roll_6", "roll_12"]

    def features_of(data):
        out = build_features(spark.createDataFrame(data, MONTHLY_SALES), inference=True).collect()
        return Counter(
            _key([r["CreateDate"], r["IdCompany"], r["IdWarehouse"], r["IdProduct"], r["NameProduct"]]
                 + [r[n] for n in names])
            for r in out
            if (r["CreateDate"], r["IdCompany"], r["IdWarehouse"], r["IdProduct"], r["NameProduct"])
            == (rows[i][0], rows[i][1], rows[i][2], rows[i][4], rows[i][5]))

    assert features_of(rows) == features_of(changed)
