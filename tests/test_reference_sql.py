"""Every job with an exact answer against its reference SQL, run by DuckDB on the same tables."""

import pytest

from growthlens.plans import growth, maintenance, quality, reports, stages, tables
from growthlens.plans.sql import reference_sql, reference_sql_names
from oracle import assert_same

MODULES = [growth, stages, tables, reports, quality, maintenance]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    # Replays are committed as one block here; day-by-day commits are tested against blocks elsewhere.
    kwargs = {"days_per_commit": 92} if "replay" in name else {}
    assert_same(_job(name)(spark, sf001, **kwargs), sf001, reference_sql(name))
