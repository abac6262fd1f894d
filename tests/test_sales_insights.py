"""Cube, reconciliation, triggers, recommendations, baskets, alerts, elasticity and daily
summaries against plain versions in pandas, on the test tables and on made-up sales."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import baskets, cube, recommendations, reports, signals, summaries, triggers
from salesmart.session import new_scratch_dir
from tests.conftest import data_root

CUTOFF = dt.date(2025, 7, 1)


@pytest.fixture(scope="module")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    return path if os.path.exists(path) else os.path.join(data_root(), "sf0.001")


def test_cube_counts_every_grouping(spark, odd):
    star = jobs.sales_star(spark, odd).select("order_date", "order_number", "customer_key", "sales_amount", "quantity", *cube.ATTRIBUTES).collect()
    expected = {}
    for r in star:
        for chosen in itertools.chain.from_iterable(itertools.combinations(cube.ATTRIBUTES, n) for n in range(5)):
            key = (r.order_date and r.order_date.year, ",".join(chosen), *(r[a] if a in chosen else None for a in cube.ATTRIBUTES))
            group = expected.setdefault(key, [0, 0, set(), set()])
            group[0] += r.sales_amount or 0
            group[1] += r.quantity or 0
            group[2].add(r.order_number)
            group[3].add(r.customer_key)
    rows = jobs.sales_cube(spark, odd).collect()
    assert {tuple(r[:6]): tuple(r[6:]) for r in rows} == {k: (v[0], v[1], len(v[2] - {None}), len(v[3] - {None})) for k, v in expected.items()}
    assert len(rows) == len(expected)


def test_reconciliation_accounts_for_every_line(spark, odd):
    rows = jobs.source_to_gold_reconciliation(spark, odd).toPandas()
    raw, fact = (spark.read.parquet(f"{odd}/crm_sales_details.parquet"), jobs.fact_sales(spark, odd))
    silver = jobs.silver_sales(spark, odd)
    assert rows.source_lines.sum() == raw.count() and rows.fact_lines.sum() == fact.count()
    assert rows.source_amount.sum() == raw.agg(F.sum("sls_sales")).first()[0]
    assert rows.silver_amount.sum() == silver.agg(F.sum("sls_sales")).first()[0]
    assert rows.orphan_lines.sum() == jobs.orphan_sales(spark, odd).count()
    assert (rows.fact_lines >= rows.source_lines).all()
    assert ((rows.fact_lines == rows.source_lines) == (rows.multiplied_lines == 0)).all()
    assert rows.month.is_unique


def test_triggers_are_raised_once(spark):
    days = [(1, "2025-01-01"), (1, "2025-01-01"), (1, "2025-01-31"), (1, "2025-03-03"), (2, "2025-03-01"), (3, "2025-12-20"), (None, "2025-01-01"), (4, None)]
    fact = spark.createDataFrame(days, "customer_key long, day string").select("customer_key", F.col("day").cast("date").alias("order_date"))
    log, day = new_scratch_dir(spark, "triggers"), dt.date.fromisoformat
    first = [tuple(r) for r in triggers.reengagement_triggers(fact, log, dt.date(2025, 3, 2)).collect()]
    assert first == [(1, day("2025-01-31"), day("2025-03-02"), 2, None)]
    later = {tuple(r) for r in triggers.reengagement_triggers(fact, log, dt.date(2025, 4, 2)).collect()}
    assert later == {(1, day("2025-01-31"), day("2025-03-02"), 2, day("2025-03-03")), (1, day("2025-03-03"), day("2025-04-02"), 3, None),
                     (2, day("2025-03-01"), day("2025-03-31"), 1, None)}
    files = set(spark.read.parquet(log).inputFiles())
    assert {tuple(r) for r in triggers.reengagement_triggers(fact, log, dt.date(2025, 4, 2)).collect()} == later
    assert set(spark.read.parquet(log).inputFiles()) == files


def test_recommendations_find_new_purchases(spark, sf001):
    fact = jobs.fact_sales(spark, sf001).where("customer_key is not null and product_key is not null and order_date is not null")
    pairs = fact.select("customer_key", "product_key", (F.col("order_date") < F.lit(CUTOFF)).alias("early")).distinct().toPandas()
    early = set(zip(*pairs[pairs.early][["customer_key", "product_key"]].to_numpy().T.tolist(), strict=True))
    customers, products = {c for c, _ in early}, Counter(p for _, p in early)
    new = {(c, p) for c, p in pairs[~pairs.early][["customer_key", "product_key"]].itertuples(index=False) if c in customers and p in products} - early
    best = sorted(products, key=lambda p: (-products[p], p))
    popular = {(c, p) for c in customers for p in [p for p in best if (c, p) not in early][:10]}
    found = jobs.product_recommendations(spark, sf001).toPandas()
    chosen = set(found[["customer_key", "product_key"]].itertuples(index=False, name=None))
    assert len(new & chosen) >= 0.9 * len(new & popular)
    assert len(chosen) == len(found) and not chosen & early
    bought = Counter(c for c, _ in early)
    sizes = found.groupby("customer_key").size()
    assert all(sizes.get(c, 0) == min(10, len(products) - bought[c]) for c in customers) and set(sizes.index) <= customers
    ordered = found.sort_values(["customer_key", "rank"]).groupby("customer_key")
    assert (ordered["rank"].max() == sizes).all() and (ordered["rank"].min() == 1).all()
    assert (ordered["score"].diff().dropna() <= 0).all()


def test_taste_decides_between_equal_products(spark):
    products = spark.createDataFrame([(i, "A" if i < 5 else "B") for i in range(10)], "product_key long, category string")
    sold = [(c, p) for c in range(40) for p in range(10) if (p < 5) == (c < 20) and (c + p) % 5] + [(99, 0), (99, 1), (99, 2)]
    fact = spark.createDataFrame([(c, p, dt.date(2025, 1, 1)) for c, p in sold], "customer_key long, product_key long, order_date date")
    found = recommendations.recommend_products(fact, products, CUTOFF, count=2).where("customer_key = 99").orderBy("rank").collect()
    assert [r.product_key for r in found] == [3, 4]
    assert recommendations.recommend_products(fact, products, dt.date(2024, 1, 1)).collect() == []


def test_baskets_match_brute_force(spark):
    random.seed(2)
    names = ["a", "b", "c", "é", "Z", "d"]
    orders = {f"o{i}": random.choices(names, k=random.randint(1, 7)) for i in range(40)}
    products = spark.createDataFrame([(i, n) for i, n in enumerate(names)] + [(9, "a"), (10, None)], "product_key long, product_number string")
    lines = [(o, names.index(n)) for o, found in orders.items() for n in found] + [("o1", 9), (None, 1), ("x", 10), ("y", None)]
    found = baskets.frequent_baskets(spark.createDataFrame(lines, "order_number string, product_key long"), products)
    orders["o1"].append("a")
    sets = [set(o) for o in orders.values()]
    share = {n: sum(n in s for s in sets) / len(sets) for n in names}
    expected = {}
    for size in range(3, len(names) + 1):
        for chosen in itertools.combinations(sorted(names), size):
            count = sum(set(chosen) <= s for s in sets)
            if count >= 3:
                expected[chosen] = (size, count, pytest.approx(count / len(sets) / math.prod(share[n] for n in chosen)))
    assert {tuple(r.products): (r["size"], r.orders, r.lift) for r in found.collect()} == expected


def test_baskets_of_many_orders_grow_only_frequent_sets(spark):
    """Long orders that share three products at most: nearly all of their sets are rare."""
    products = spark.range(4000).select(F.col("id").alias("product_key"), F.format_string("p%04d", "id").alias("product_number"))
    own = [(f"o{i}", 3 + 60 * i + k) for i in range(60) for k in range(60)]
    lines = own + [(f"o{i}", k) for i in range(5) for k in range(3)]
    found = baskets.frequent_baskets(spark.createDataFrame(lines, "order_number string, product_key long"), products).collect()
    assert [(r.products, r["size"], r.orders) for r in found] == [(["p0000", "p0001", "p0002"], 3, 5)]
    none = baskets.frequent_baskets(spark.createDataFrame([], "order_number string, product_key long"), products)
    assert none.collect() == []


def _plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_orders_and_customers_are_counted_without_copies_of_lines(spark):
    day = dt.date(2025, 1, 1)
    lines = [("a", 1, day, 5, 1), ("a", 1, day, 6, 1), ("b", 2, day, None, 2), (None, 2, day, 1, 1), ("c", None, None, 9, 9)]
    fact = spark.createDataFrame(lines, "order_number string, customer_key long, order_date date, sales_amount long, quantity long")
    trend = reports.sales_trend(fact, "day")
    assert [tuple(r) for r in trend.collect()] == [(day, 12, 5, 2, 2, 4)]
    assert "Expand" not in _plan(trend)


def test_products_bought_are_left_out_without_another_join(spark):
    fact = spark.createDataFrame([(c, c % 3, dt.date(2025, 1, 1)) for c in range(9)], "customer_key long, product_key long, order_date date")
    found = recommendations.recommend_products(fact, spark.createDataFrame([(i, "A") for i in range(3)], "product_key long, category string"), CUTOFF)
    assert {(r.customer_key, r.product_key) for r in found.collect()} == {(c, p) for c in range(9) for p in range(3) if p != c % 3}
    assert "LeftAnti" not in _plan(found)


def test_ids_with_equal_attributes_are_counted_before_groupings(spark):
    rows = [(dt.date(2025, 1, 1), "x", "y", f"o{i}", i, 1, 1) for i in range(50)]
    star = spark.createDataFrame(rows, "order_date date, country string, category string, order_number string, customer_key long, sales_amount long, quantity long")
    found = cube.sales_cube(star, ("country", "category"))
    assert sorted((r.grouped_by, r.orders, r.customers, r.revenue) for r in found.collect()) == [(g, 50, 50, 50) for g in ("", "category", "country", "country,category")]
    assert _plan(found).count("count(1)") == 2


def _monthly_sales(change):
    rows = []
    for i in range(84):
        month = dt.date(2019 + i // 12, i % 12 + 1, 5)
        usual = (500 if month.month == 1 else 1000) + (i * 37) % 41
        rows.append((1, "Bikes", month, int(usual * change.get((month.year, month.month), 1))))
    return rows


def test_a_planted_drop_raises_an_alert_and_january_does_not(spark):
    schema = "product_key long, category string, order_date date, sales_amount long"
    rows = _monthly_sales({(2024, 5): 0.4})
    found = signals.seasonal_revenue_alerts(spark.createDataFrame(rows, schema), dt.date(2026, 1, 1)).toPandas()
    assert len(found) == 84 and found[found.alert].month.tolist() == [dt.date(2024, 5, 1)]
    # The figures of a month follow from the months before it.
    revenue = [r[3] for r in rows]
    def level(i):
        return pd.Series(revenue[i - 12:i]).median()
    found = found.sort_values("month").reset_index(drop=True)
    i = 60
    expected = level(i) * pd.Series([revenue[j] / level(j) for j in range(i % 12 + 12, i, 12)]).median()
    assert found.expected_revenue[i] == pytest.approx(expected) and found.deviation[i] == pytest.approx(revenue[i] / expected - 1)
    assert found.expected_revenue[:24].isna().all() and found.expected_revenue[24:].notna().all()


def test_known_elasticity_is_recovered(spark):
    rows, prices = [], {}
    for year in range(2019, 2026):
        for product in range(6):
            prices[product, year] = 100 + (product * 7 + year * 13) % 60
            # Line A sells 1/price**2 of a scale of its own; one product of line B makes up the rest of the market.
            rows.append(("A", product, dt.date(year, 1, 1), round((product + 1) * 1e9 / prices[product, year] ** 2)))
        rows.append(("B", 9, dt.date(year, 1, 1), 10**8 - sum(r[3] for r in rows[-6:])))
    star = spark.createDataFrame([(line, p, day, units, units * prices.get((p, day.year), 5)) for line, p, day, units in rows],
                                 "product_line string, product_key long, order_date date, quantity long, sales_amount long")
    found = {r.product_line: r for r in signals.price_elasticity(star).collect()}
    assert found["A"].elasticity == pytest.approx(-2, abs=1e-3) and found["A"].products == 6
    assert found["B"].elasticity is None and found["B"].units == sum(r[3] for r in rows if r[0] == "B")


def test_rolling_windows_from_daily_summaries(spark, sf001):
    fact = jobs.fact_sales(spark, sf001)
    found = jobs.rolling_sales_summaries(spark, sf001).toPandas()
    lines = fact.where("order_date is not null").select("order_date", "order_number", "customer_key", "sales_amount").toPandas()
    lines["day"] = pd.to_datetime(lines.order_date)
    orders = lines.dropna(subset="order_number").groupby(["day", "order_number"]).sales_amount.sum().reset_index()
    assert len(found) == 4 * lines.day.nunique()
    random.seed(1)
    for row in random.sample(list(found.itertuples()), 150):
        end = pd.Timestamp(row.end_date)
        inside = lines[(lines.day <= end) & (lines.day > end - pd.Timedelta(days=row.window_days))]
        assert (row.lines, row.revenue) == (len(inside), inside.sales_amount.sum())
        assert abs(row.customers - inside.customer_key.nunique()) <= 0.05 * inside.customer_key.nunique()
        values = orders[(orders.day <= end) & (orders.day > end - pd.Timedelta(days=row.window_days))].sales_amount
        assert (values == row.median_order_value).any()
        assert max((values < row.median_order_value).mean(), (values > row.median_order_value).mean()) <= 0.52


def test_days_without_orders(spark):
    fact = spark.createDataFrame([(dt.date(2025, 1, 1), None, None, None), (dt.date(2025, 1, 20), "o", 1, None)],
                                 "order_date date, order_number string, customer_key long, sales_amount long")
    found = summaries.rolling_summaries(summaries.daily_summaries(fact), windows=(7,)).orderBy("end_date").collect()
    assert [tuple(r[2:]) for r in found] == [(1, 0, 0.0, None), (1, 0, 1.0, 0.0)]
