"""Jobs without a SQL statement, checked against brute-force Python versions
on the sample tables or on rows built here (made up for the tests)."""

import itertools
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import clean
from ledgerline.operators.baskets import baskets
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.ranking import global_positions
from ledgerline.operators.sales import order_sales
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.plans import approx, customers, products, quality
from ledgerline.plans.common import clean_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    return clean_tables(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def basket_sets(tables):
    return [set(r["items"]) for r in baskets(tables).collect()]


def test_frequent_sets_match_enumeration(tables, basket_sets):
    n = len(basket_sets)
    counts = Counter()
    for b in basket_sets:
        for size in (1, 2, 3):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] += 1
    want = {c: k for c, k in counts.items() if k >= 0.01 * n}
    got = {tuple(r["items"]): r["orders"] for r in products.frequent_product_sets(tables).collect()}
    assert max(len(k) for k in got) <= 3
    assert got == want


def test_product_pairs_match_enumeration(tables, basket_sets):
    n = len(basket_sets)
    single, pair = Counter(), Counter()
    for b in basket_sets:
        single.update(b)
        pair.update(itertools.permutations(sorted(b), 2))
    want = {(a, b): (k, single[a]) for (a, b), k in pair.items() if k >= 0.005 * n}
    got = {(r.product_a, r.product_b): (r.together, r.orders_a)
           for r in products.product_pairs(tables).collect()}
    assert got == want


def test_global_positions_match_sorted_order(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 97).alias("v"))
    got = {r.id: r.position for r in global_positions(
        df, [F.col("v").desc(), F.col("id").asc()], partitions=7).collect()}
    ranked = sorted(((r.v, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert got == {i: p + 1 for p, (_, i) in enumerate(ranked)}


def test_rfm_scores_match_python(tables):
    per_order = order_sales(tables).collect()
    latest = max(r.order_date for r in per_order)
    agg = defaultdict(lambda: [None, 0, Decimal(0)])
    for r in per_order:
        if r.customer_id is None:
            continue
        a = agg[r.customer_id]
        a[0] = r.order_date if a[0] is None or r.order_date > a[0] else a[0]
        a[1] += 1
        a[2] += r.revenue or 0
    n = len(agg)
    score = lambda p: 1 + (5 * (p - 1)) // n
    rec = sorted(agg, key=lambda c: (-(latest - agg[c][0]).days, c))
    freq = sorted(agg, key=lambda c: (agg[c][1], c))
    mon = sorted(agg, key=lambda c: (agg[c][2], c))
    want = {c: (score(rec.index(c) + 1), score(freq.index(c) + 1), score(mon.index(c) + 1))
            for c in agg}
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score)
           for r in customers.customer_rfm_scores(tables).collect()}
    assert got == want


def test_sample_is_exact_stable_and_nested(spark, tables):
    small = {r.order_id for r in quality.sample_orders_exact(tables, n=50, seed=7).collect()}
    big = {r.order_id for r in quality.sample_orders_exact(tables, n=200, seed=7).collect()}
    resplit = CleanTables(tables.customers, tables.employees, tables.products,
                          tables.orders.repartition(13), tables.order_items)
    again = {r.order_id for r in quality.sample_orders_exact(resplit, n=50, seed=7).collect()}
    assert len(small) == 50 and len(big) == 200 and small <= big and small == again
    everything = quality.sample_orders_exact(tables, n=10 ** 6).count()
    assert everything == tables.orders.count()


def test_heavy_hitters_bound(spark):
    rows = [("hot", 1000.0)] * 50 + [(f"k{i}", 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, w double").repartition(5)
    est = {r.key: r.estimate for r in heavy_hitters(df, "key", "w").collect()}
    total = 50_000 + 3000
    assert est["hot"] <= 50_000 and est["hot"] >= 50_000 - 5 * total / 101


def test_approx_jobs_within_stated_error(tables):
    per_order = order_sales(tables).collect()
    buyers = defaultdict(set)
    for r in per_order:
        if r.customer_id is not None:
            buyers[r.order_date.strftime("%Y-%m")].add(r.customer_id)
    for r in approx.approx_buyers_by_month(tables).collect():
        exact = len(buyers[r.order_month])
        assert abs(r.buyers_estimate - exact) <= 0.05 * exact
    lines = tables.order_items.join(tables.orders.where("order_status != 'Cancelled'"),
                                    "order_id").where("product_id is not null")
    units = {r.product_id: r.u for r in lines.groupBy("product_id")
             .agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in approx.approx_heavy_products(tables).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.005 * total:
            assert p not in got
    for p, e in got.items():
        assert abs(e - units[p]) <= 0.02 * units[p]


def test_shares_of_units_count_lines_without_a_product(spark):
    lines = [dict(order_item_id="L1", quantity=3), dict(order_item_id="L2", product_id=None, quantity=1)]
    row, = approx.approx_heavy_products(clean(spark, order_headers=[dict(order_id="O1")], order_lines=lines)).collect()
    assert (row.product_id, row.units_estimate, row.share_pct_estimate) == ("P1", 3, 75)


def test_quantiles_within_two_percent(tables):
    vals = defaultdict(list)
    for r in order_sales(tables, customers=True).collect():
        if r.revenue is not None:
            vals[r.customer_type].append(float(r.revenue))
    for r in approx.approx_order_value_quantiles(tables).collect():
        xs = sorted(vals[r.customer_type])
        assert r.orders == len(xs)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = xs[max(0, math.ceil(q * len(xs)) - 1)]
            assert abs(est - exact) <= 0.02 * exact


def test_outliers_match_python(tables):
    values = defaultdict(list)
    for r in order_sales(tables).collect():
        if r.customer_id is not None and r.revenue is not None:
            values[r.customer_id].append((r.order_id, r.revenue))
    want = set()
    for c, vs in values.items():
        if len(vs) < 5:
            continue
        mean = sum(v for _, v in vs) / len(vs)
        sd = (sum((v - mean) ** 2 for _, v in vs) / len(vs)).sqrt()
        want |= {o for o, v in vs if sd > 0 and v > mean + 3 * sd}
    got = {r.order_id for r in customers.order_value_outliers(tables).collect()}
    assert got == want


def test_large_sample_uses_the_same_draw(spark, tables, monkeypatch):
    from ledgerline.operators import sampling
    small = {r.order_id for r in quality.sample_orders_exact(tables, n=300, seed=11).collect()}
    monkeypatch.setattr(sampling, "TOP_N_LIMIT", 10)
    ranked = {r.order_id for r in quality.sample_orders_exact(tables, n=300, seed=11).collect()}
    assert ranked == small


def test_restatement_matches_recleaning_each_cutoff(spark, data_root):
    from datetime import datetime

    from ledgerline.plans import business, timeliness
    from ledgerline.plans.common import landed_tables
    from ledgerline.sources.landed import LandedTables

    landed = landed_tables(spark, f"{data_root}/sf0.001")
    got = {r.order_month: r for r in timeliness.late_revenue_restatement(landed).collect()}
    final = {r.order_month: r.revenue
             for r in business.monthly_revenue(CleanTables.from_landed(landed)).collect()}
    for month, row in got.items():
        y, m = int(month[:4]), int(month[5:])
        cutoff = datetime(y + (m + 1) // 12, (m + 1) % 12 + 1, 1)
        subset = LandedTables(
            landed.customers, landed.employees, landed.products,
            landed.order_headers.where(F.col("ingested_at") < F.lit(cutoff)),
            landed.order_lines.where(F.col("ingested_at") < F.lit(cutoff)))
        at_close = {r.order_month: r.revenue
                    for r in business.monthly_revenue(CleanTables.from_landed(subset)).collect()}
        assert row.revenue_at_close == at_close.get(month, Decimal("0.00")), month
        assert row.revenue_final == final.get(month, Decimal("0.00")), month
        assert row.late_revenue == row.revenue_final - row.revenue_at_close
    assert set(got) == set(final)


def test_copy_conflicts_match_python(spark, data_root):
    from collections import defaultdict

    from ledgerline.plans.common import landed_tables
    from ledgerline.plans.quality import CUSTOMER_BUSINESS_COLUMNS, customer_copy_conflicts

    landed = landed_tables(spark, f"{data_root}/odd")
    values = defaultdict(lambda: defaultdict(set))
    copies = defaultdict(int)
    for r in landed.customers.collect():
        copies[r.customer_id] += 1
        for c in CUSTOMER_BUSINESS_COLUMNS:
            values[r.customer_id][c].add(getattr(r, c))
    want = {}
    for cid, cols in values.items():
        differing = sorted(c for c, vs in cols.items() if len(vs) > 1)
        if copies[cid] > 1 and differing:
            want[cid] = (copies[cid], differing)
    got = {r.customer_id: (r.copies, list(r.differing_columns))
           for r in customer_copy_conflicts(landed).collect()}
    assert got == want and want
