"""Small hand-checked lifecycle inputs and their expected growth rows.

Days are written as numbers: ``d`` is 2023-01-d, and 0 is 2022-12-31.  State
strings use N, R, U, C, S for New, Retained, Resurrected, Churned, Stale, and
``-`` marks a day without a row.  The ids and times are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

STATE = {"N": "New", "R": "Retained", "U": "Resurrected", "C": "Churned", "S": "Stale"}


def day(n: int) -> dt.date:
    return dt.date(2022, 12, 31) + dt.timedelta(days=n)


def ts(n: int, hh=12, mm=0, ss=0) -> dt.datetime:
    return dt.datetime.combine(day(n), dt.time(hh, mm, ss))


BIG = 900719925474099301

# Fixture A: (user_id, event_time) rows.
EVENTS_A = [
    (1, ts(1, 0, 0, 0)), (1, ts(1, 23, 59, 59)), (1, ts(2, 0, 0, 0)), (1, ts(4)),
    (2, ts(1)), (2, ts(8)),
    (3, ts(1)), (3, ts(10)),
    (4, ts(0)), (4, ts(3)),
    (5, ts(1)), (5, ts(7)),
    (6, ts(2)), (6, ts(10)),
    (BIG, ts(10)),
    (7, None),
    (8, dt.datetime(2023, 2, 1, 12)),
    (None, ts(5)),
]
EVENTS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType())]
)


def expand(table: dict) -> dict:
    """{user: (first, daily, weekly, last_actives, final_list)} -> {(user, date): row tuple without list}."""
    out = {}
    for user, (first, daily, weekly, lasts) in table.items():
        for i, (d, w, la) in enumerate(zip(daily.split(), weekly.split(), lasts.split()), start=1):
            if d == "-":
                continue
            out[(str(user), day(i))] = (
                day(first) if first is not None else None,
                None if la == "_" else day(int(la)),
                STATE[d],
                STATE[w],
            )
    return out


# Fixture B: backfill of A over days 1..10 (as written).
BACKFILL_B = {
    1: (1, "N R C U C S S S S S", "N R C R C C C C C C", "1 2 2 4 4 4 4 4 4 4"),
    2: (1, "N C S S S S S U C S", "N C C C C C C R C C", "1 1 1 1 1 1 1 8 8 8"),
    3: (1, "N C S S S S S S S U", "N C C C C C C C S U", "1 1 1 1 1 1 1 1 1 10"),
    4: (0, "S S S C S S S S S S", "S S S C C C C C C C", "_ _ 3 3 3 3 3 3 3 3"),
    5: (1, "N C S S S S U C S S", "N C C C C C R C C C", "1 1 1 1 1 1 7 7 7 7"),
    6: (2, "- N C S S S S S S U", "- N C C C C C C C U", "- 2 2 2 2 2 2 2 2 10"),
    BIG: (10, "- - - - - - - - - N", "- - - - - - - - - N", "- - - - - - - - - 10"),
}
BACKFILL_B_LISTS = {1: [1, 2, 4], 2: [1, 8], 3: [1, 10], 4: [3], 5: [1, 7], 6: [2, 10], BIG: [10]}
CONSISTENT_USER_4 = (0, "C S U C S S S S S S", "C C R C C C C C C C", "0 0 3 3 3 3 3 3 3 3")

# Fixture C: replay of A from an empty table over days 1..10 (as written).
REPLAY_C = {
    1: (1, "N R C U C S S S S S", "N R S R S S S S S S", "1 2 2 4 4 5 6 7 8 9"),
    2: (1, "N C S S S S S U C S", "N S S S S S S R S S", "1 1 2 3 4 5 6 8 8 9"),
    3: (1, "N C S S S S S S S U", "N S S S S S S S S R", "1 1 2 3 4 5 6 7 8 10"),
    4: (3, "- - N C S S S S S S", "- - N S S S S S S S", "- - 3 3 4 5 6 7 8 9"),
    5: (1, "N C S S S S U C S S", "N S S S S S R S S S", "1 1 2 3 4 5 7 7 8 9"),
    6: (2, "- N C S S S S S S U", "- N S S S S S S S R", "- 2 2 3 4 5 6 7 8 10"),
    BIG: (10, "- - - - - - - - - N", "- - - - - - - - - N", "- - - - - - - - - 10"),
}
REPLAY_C_LISTS = {1: [4, 2, 1], 2: [8, 1], 3: [10, 1], 4: [3], 5: [7, 1], 6: [10, 2], BIG: [10]}

# Fixture D: seeded snapshot of day 9 -> step to day 10.
# user: (seed first, seed last, seed list or None, active on 10, daily, weekly, new last, new list)
STEP_D = {
    11: (1, 9, [1, 9], True, "R", "R", 10, [10, 1, 9]),
    12: (1, 4, [1, 4], True, "U", "R", 10, [10, 1, 4]),
    13: (1, 3, [1, 3], True, "U", "U", 10, [10, 1, 3]),
    14: (1, 9, [1, 9], False, "C", "S", 9, [1, 9]),
    15: (1, 3, [1, 3], False, "S", "S", 9, [1, 3]),
    16: (1, 2, [1, 2], False, "S", "C", 9, [1, 2]),
    17: (0, None, [], True, "S", "S", 10, [10]),
    18: (0, None, [], False, "S", "S", 9, []),
    19: (1, 5, None, False, "S", "S", 9, [None]),
    21: (1, 2, [1, 2], True, "U", "U", 10, [10, 1, 2]),
}
NEW_IN_D = 20
