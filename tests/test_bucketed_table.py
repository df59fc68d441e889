"""The bucketed growth table: equal rows, and daily steps that leave the snapshot where it lies."""

import datetime as dt
import re

import pytest

from growthlens.operators.activity import event_activity
from growthlens.plans import growth
from growthlens.schema import GROWTH_SCHEMA
from growthlens.sources.bucketed_table import BucketedGrowthTable
from growthlens.sources.readers import read_growth_snapshot, read_user_events

DAY = dt.date(2025, 11, 1)


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def stored(spark, sf0001, tmp_dir):
    table = BucketedGrowthTable.create(spark, f"{tmp_dir}/growth", buckets=6)
    table.append(read_growth_snapshot(spark, sf0001))
    return table


def exchanges_above_scan(plan: str) -> int:
    """Exchanges between the snapshot's scan and the join, read from the indented plan."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    depth, found = len(re.match(r"[ :+\-]*", lines[at])[0]), 0
    for line in reversed(lines[:at]):
        own = len(re.match(r"[ :+\-]*", line)[0])
        if own < depth:
            depth = own
            if "Join" in line:
                return found
            found += "Exchange" in line
    raise AssertionError("no join above the scan")


def test_replacing_compacting_and_clearing(spark, stored):
    days = stored.partition_days()
    every = stored.read().collect()
    stored.replace_days(spark.createDataFrame([r for r in every if r.date == days[0]][:5], GROWTH_SCHEMA), days[:2])
    left = [r for r in every if r.date == days[0]][:5] + [r for r in every if r.date not in days[:2]]
    assert rows_of(stored.read()) == sorted(map(str, left))
    stored.compact(days[0], days[-1])
    assert rows_of(stored.read()) == sorted(map(str, left))
    stored.clear()
    assert stored.read().count() == 0
    assert BucketedGrowthTable.create(spark, stored.path).buckets == 6
