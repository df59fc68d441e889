"""growthlens: user lifecycle (growth accounting) analytics on Apache Spark.

From an activity log of (user, event time) rows the library produces one row per
user per calendar day with the user's first and last active days, the list of
active days so far, and a daily and a weekly lifecycle state: New, Retained,
Resurrected, Churned or Stale.  It backfills whole date ranges in one pass,
advances a date-partitioned growth table one day at a time, replays days,
restates late data, and derives the usual lifecycle reports from the same
building blocks.  Everything is expressed with DataFrame operations so that
Catalyst plans it and it scales with the cluster.
"""

from growthlens.schema import GROWTH_COLUMNS, GROWTH_SCHEMA, USER_EVENTS_SCHEMA

__all__ = ["GROWTH_COLUMNS", "GROWTH_SCHEMA", "USER_EVENTS_SCHEMA"]
