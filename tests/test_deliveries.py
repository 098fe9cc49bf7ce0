"""Deliveries that replace each other, also after a load was stopped at any point."""

import datetime

import pytest

from basketflow.operators.deliveries import current_loads, delivered_months, load_delivery, stored_rows
from tests.frames import table

JANUARY, FEBRUARY = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)


def rows(spark, *values):
    return spark.createDataFrame([(v, datetime.datetime(2024, 1, v)) for v in values], "CustomerID long, Timestamp timestamp_ntz")


def content(spark, root):
    return sorted((r.delivery, r.CustomerID) for r in stored_rows(spark, root).collect())


def test_a_delivery_replaces_its_earlier_version(spark, tmp_path):
    root = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        stored_rows(spark, root)
    load_delivery(rows(spark, 1, 1), root, JANUARY)
    load_delivery(rows(spark, 5), root, FEBRUARY)
    load_delivery(rows(spark, 1, 1, 2), root, JANUARY)
    expected = [(JANUARY, 1), (JANUARY, 1), (JANUARY, 2), (FEBRUARY, 5)]
    assert content(spark, root) == expected
    load_delivery(rows(spark, 1, 1, 2), root, JANUARY)
    assert content(spark, root) == expected
    counted = {(r.delivery, r.event_month): (r.rows, r.customers) for r in delivered_months(stored_rows(spark, root)).collect()}
    assert counted == {(JANUARY, JANUARY): (3, 2), (FEBRUARY, JANUARY): (1, 1)}
    load_delivery(rows(spark), root, FEBRUARY)
    assert content(spark, root) == expected[:3]


def test_a_stopped_load_is_not_seen(spark, tmp_path):
    """A stop leaves a folder without its end marker: empty, with some files, or with all of them."""
    root = tmp_path / "table"
    load_delivery(rows(spark, 1), str(root), JANUARY)
    for step in range(3):
        load_delivery(rows(spark, 7, 8, 9), str(root), JANUARY)
        stopped = root / "delivery=2024-01-01" / f"load={2 + 2 * step}"
        for file in [stopped / "_SUCCESS", *(sorted(stopped.glob("part-*"))[:2 - step])]:
            file.unlink()
        assert content(spark, str(root)) == [(JANUARY, 1)]
        load_delivery(rows(spark, 1), str(root), JANUARY)
        assert content(spark, str(root)) == [(JANUARY, 1)]
        assert current_loads(spark, str(root))["2024-01-01"].endswith(f"load={3 + 2 * step}")
