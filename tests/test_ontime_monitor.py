"""The on-time monitor gives one result however orders arrive, and goes on after a stop.  All orders are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from marketlens.schemas import ORDERS
from marketlens.streaming.ontime import current_rates, start_monitor
from tests.builders import D, T, customer, make_tables, order

MONDAY = T(2017, 5, 1)
LATE, EARLY = MONDAY + dt.timedelta(days=11), MONDAY + dt.timedelta(days=9)


def some_orders() -> list[dict]:
    orders = [order(f"a{i:02}", MONDAY + dt.timedelta(hours=8 * i), delivered=EARLY, promised=EARLY if i else LATE) for i in range(20)]
    orders += [order("late", MONDAY, "c-a00", delivered=LATE), order("north", T(2015, 1, 1), delivered=T(2016, 1, 1))]
    orders += [order("open", MONDAY), order("lost", MONDAY, delivered=LATE, status="canceled"), order("unknown", MONDAY, delivered=EARLY)]
    return orders


@pytest.fixture
def customers(spark):
    people = [customer(o["customer_id"], "x", None if o["order_id"] == "north" else "SP") for o in some_orders() if o["order_id"] != "unknown"]
    return make_tables(spark, customers=list({p["customer_id"]: p for p in people}.values())).customers


EXPECTED = {
    (dt.date(2014, 12, 29), None, 1, 0, D("0.0"), False),
    (dt.date(2017, 5, 1), "SP", 21, 20, D("95.2"), True),
}


def arrive(spark, folder: str, orders: list[dict]) -> None:
    """One more file of orders."""
    spark.createDataFrame([tuple(o.values()) for o in orders], ORDERS.schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_order_of_arrival_batches_repeats_and_a_restart_change_nothing(spark, scratch_dir, customers, seed):
    pick, orders = random.Random(seed), some_orders() * 2
    pick.shuffle(orders)
    incoming, out = f"{scratch_dir}/incoming", f"{scratch_dir}/monitor"
    assert current_rates(spark, out).collect() == []
    for start in range(0, len(orders), 18):
        arrive(spark, incoming, orders[start : start + 9])
        arrive(spark, incoming, orders[start + 9 : start + 18])
        start_monitor(spark, incoming, customers, out, files_per_batch=1).awaitTermination()
    assert {tuple(row) for row in current_rates(spark, out).collect()} == EXPECTED


def test_a_batch_that_fails_is_neither_lost_nor_counted_twice(spark, scratch_dir, customers, monkeypatch):
    from marketlens.streaming import ontime

    incoming, out = f"{scratch_dir}/incoming", f"{scratch_dir}/monitor"
    arrive(spark, incoming, some_orders()[:15])
    start_monitor(spark, incoming, customers, out).awaitTermination()
    before = current_rates(spark, out).collect()
    arrive(spark, incoming, some_orders()[10:])

    def stopped(*args):
        raise RuntimeError("stopped after writing")

    with monkeypatch.context() as patched:
        patched.setattr(ontime, "mark_complete", stopped)
        with pytest.raises(Exception, match="stopped after writing"):
            start_monitor(spark, incoming, customers, out).awaitTermination()
    assert current_rates(spark, out).collect() == before != [Row(*row) for row in EXPECTED]
    start_monitor(spark, incoming, customers, out).awaitTermination()
    assert {tuple(row) for row in current_rates(spark, out).collect()} == EXPECTED


def test_counts_are_kept_by_many_tasks(spark, scratch_dir, customers):
    arrive(spark, f"{scratch_dir}/incoming", some_orders())
    monitor = start_monitor(spark, f"{scratch_dir}/incoming", customers, f"{scratch_dir}/monitor")
    monitor.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(monitor.runId)) for stage in tracker.getJobInfo(job).stageIds]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One stage remembers the orders, the other keeps the counts.
    assert [stage.numTasks for stage in stages if stage].count(partitions) == 2
