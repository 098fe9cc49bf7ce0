"""Sessions, products of one order and the purchase log against plain restatements."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from basketflow.operators import baskets
from tests.frames import table, ts


def event(customer, time, action="view", product=1):
    return dict(CustomerID=customer, ProductID=product, ActionType=action, Timestamp=time, ReceivedAt=ts("2024-06-01T00:00:00"))


def test_thirty_minutes_continue_a_session(spark):
    rows = [event(1, "2024-05-01 09:50:00"), event(1, "2024-05-01 10:20:00", "add_to_cart", 2), event(1, "2024-05-01 10:50:00.000001", "purchase", 2),
            event(1, "2024-05-01 09:50:00"), event(1, "soon"), event(2, "2024-05-01 09:50:00", "add_to_cart", None), event(2, "2024-05-01 09:50:00", "add_to_cart", 7)]
    found = {(r.CustomerID, str(r.session_start)): tuple(r)[2:] for r in baskets.shopping_sessions(table(spark, "behavior_events", rows)).collect()}
    assert found == {(1, "2024-05-01 09:50:00"): (ts("2024-05-01T10:20:00"), 2, 2, 0, 1),
                     (1, "2024-05-01 10:50:00.000001"): (ts("2024-05-01T10:50:00.000001"), 1, 1, 1, 0),
                     (2, "2024-05-01 09:50:00"): (ts("2024-05-01T09:50:00"), 2, 1, 0, 1)}


def test_sessions_of_a_very_active_customer(spark):
    """Sessions that span many hours, and breaks of several hours, follow the plain rule."""
    draw, at, rows = random.Random(3), ts("2024-03-30T22:00:00"), []
    for _ in range(3000):
        at += timedelta(minutes=draw.choice([0, 1, 12, 29, 30, 31] if draw.random() < 0.98 else [90, 600, 3000]))
        rows.append((1, at, draw.randrange(9)))
    starts, last = [], None
    for _, time, _ in rows:
        if last is None or time - last > timedelta(minutes=30):
            starts.append(time)
        last = time
    frame = spark.createDataFrame(rows, "CustomerID long, EventTime timestamp_ntz, ProductID long")
    found = baskets.session_starts(frame).collect()
    assert len(found) == 3000 and {r.session_start for r in found} == set(starts)
    assert all(r.session_start == max(s for s in starts if s <= r.EventTime) for r in found)


@pytest.mark.parametrize("gap", [30, 1500])
def test_sessions_across_midnight(spark, gap):
    """Sessions of any length, breaks at midnight included, with repeated rows and products, follow the plain rule."""
    draw, rows = random.Random(11), []
    actions = ["view", "add_to_cart", "remove_from_cart", "purchase", None]
    for customer in range(40):
        at = ts("2024-02-27T23:00:00") + timedelta(minutes=draw.randrange(60))
        for _ in range(60):
            at += timedelta(minutes=draw.choice([0, 5, 29, 30, 31] if draw.random() < (0.7, 1)[customer % 4 == 0] else [200, 1380, 1440, 1470, 1500, 1501]))
            rows.append(event(customer, str(at), draw.choice(actions), draw.choice([1, 2, 3, None])))
    rows += rows[::7]
    expected, last = {}, {}
    for row in sorted({tuple(r.items()) for r in rows}, key=lambda r: r[3][1]):
        customer, product, action, time = row[0][1], row[1][1], row[2][1], ts(row[3][1])
        if customer not in last or time - last[customer][1] > timedelta(minutes=gap):
            last[customer] = (time, time)
        last[customer] = (last[customer][0], time)
        expected.setdefault((customer, last[customer][0]), []).append((time, product, action))

    def summary(done):
        by_product = {p: {a for _, q, a in done if q == p} for _, p, _ in done if p is not None}
        left = sum("add_to_cart" in a and not a & {"purchase", "remove_from_cart"} for a in by_product.values())
        return max(done, key=lambda e: e[0])[0], len(done), len(by_product), sum(a == "purchase" for _, _, a in done), left

    found = baskets.shopping_sessions(table(spark, "behavior_events", rows), gap).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {k: summary(v) for k, v in expected.items()}


def test_events_without_a_customer_have_no_session(spark):
    rows = [event(None, "2024-05-01 09:50:00"), event(None, None), event(3, None), event(3, "2024-05-01 23:59:00", None, None)]
    assert [r.CustomerID for r in baskets.shopping_sessions(table(spark, "behavior_events", rows)).collect()] == [3]


def test_sessions_within_a_day_are_shuffled_once_by_day(spark):
    """Besides dropping repeated rows; what is shuffled again holds customers who act near midnight."""
    rows = [event(c, f"2024-05-01 {8 + c % 9:02}:{m:02}:00", "view", c + m) for c in range(300) for m in (0, 20, 55)]
    sessions = baskets.shopping_sessions(table(spark, "behavior_events", rows))
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    within_day = plan[:plan.index("SortMergeJoin" if "SortMergeJoin" in plan else "BroadcastHashJoin")]
    assert "Exchange" not in within_day and sessions.count() == 600


def test_days_are_not_merged_into_few_tasks(spark):
    """Also a small log is dealt to as many tasks as a shuffle has, so that a task's memory does not depend on how well rows compress."""
    log = table(spark, "behavior_events", [event(c, "2024-05-01 09:50:00") for c in range(300)])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert baskets.shopping_sessions(log).rdd.getNumPartitions() >= partitions


@pytest.mark.parametrize("paired", [2, 1000])
def test_pairs_of_products(spark, paired):
    orders = {1: [1, 2], 2: [1, 1, 2], 3: [1], 4: [3]}
    rows = [dict(OrderID=o, ProductID=p) for o, ps in orders.items() for p in ps]
    (pair,) = baskets.products_bought_together(table(spark, "order_items", rows), paired).collect()
    assert tuple(pair)[:5] == (1, 2, 2, 3, 2) and pair.lift == pytest.approx(4 * 2 / 6)
    draw = random.Random(5)
    orders = {o: {draw.randrange(60) for _ in range(50 if o == 0 else draw.randrange(6))} for o in range(80)}
    together = Counter((a, b) for ps in orders.values() for a in ps for b in ps if a < b)
    found = baskets.products_bought_together(table(spark, "order_items", [dict(OrderID=o, ProductID=p) for o, ps in orders.items() for p in ps]), paired)
    assert {(r.ProductA, r.ProductB): r.orders_both for r in found.collect()} == together


def test_logged_and_ordered_purchases(spark):
    buy = [event(1, "a", "purchase", 1), event(1, "a", "purchase", 1), event(1, "b", "purchase", 1), event(1, "c", "purchase", 2), event(1, "c", "purchase", None),
           event(2, "a", "view", 1)]
    items = [dict(OrderID=o, ProductID=p) for o, p in ((10, 1), (10, 1), (11, 3), (99, 4))]
    headers = [dict(OrderID=10, CustomerID=1), dict(OrderID=11, CustomerID=1)]
    found = baskets.purchase_log_reconciliation(table(spark, "behavior_events", buy), table(spark, "order_items", items), table(spark, "order_headers", headers))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2, "agree"), (1, 2, 1, 0, "log only"), (1, 3, 0, 1, "orders only")]


def test_empty_tables(spark):
    events, items, headers = (table(spark, n, []) for n in ("behavior_events", "order_items", "order_headers"))
    assert baskets.shopping_sessions(events).count() == 0
    assert baskets.products_bought_together(items).count() == 0
    assert baskets.purchase_log_reconciliation(events, items, headers).count() == 0
