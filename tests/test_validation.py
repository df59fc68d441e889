"""Legacy line validation on made-up lines covering each accepted and rejected form."""

import datetime as dt

from growthlens.operators.ingest import clean_events, rejected_events, validate_imports

# Made-up export lines: (source_file, line_no, user_ref, occurred_at, event_name, payload).
LINES = [
    ("f1", 1, " 42 ", "2025-11-02 10:00:00", " PURCHASE ", None),
    ("f1", 2, "007", "2025-11-02T10:00:00.123456Z", "search", None),
    ("f1", 3, "\t9\t", "  2025-11-03  ", "App_Open", None),
    ("f1", 4, "", "2025-11-03", "x", None),
    ("f1", 5, None, "2025-11-03", "x", None),
    ("f1", 6, "5", "2025-02-30", "x", None),
    ("f1", 7, "5", "2025-13-01", "x", None),
    ("f1", 8, "5", "03/11/2025", "x", None),
    ("f1", 9, "5", "1762000000", "x", None),
    ("f1", 10, "5", "unknown", "x", None),
    ("f1", 11, "5", "0000-00-00 00:00:00", "x", None),
    ("f1", 12, "5", "2025-11-03 24:00:00", "x", None),
    ("f1", 13, "5", None, "x", None),
    ("f1", 14, "guest-3fa91c", "2024-02-29T23:59:59Z", "x", None),
    ("f1", 15, "5", "2025-11-03 10:00:00.1234567", "x", None),
    ("f1", 16, "5", "0000-01-01", "x", None),
    ("f1", 1, " 42 ", "2025-11-02 10:00:00", " PURCHASE ", None),
]
SCHEMA = "source_file string, line_no long, user_ref string, occurred_at string, event_name string, payload string"


def test_each_form(spark):
    out = {r.line_no: r for r in validate_imports(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert len(out) == 16
    assert (out[1].user_id, out[1].activity_date, out[1].event_name, out[1].reason) == ("42", dt.date(2025, 11, 2), "purchase", None)
    assert (out[2].user_id, out[2].reason) == ("007", None)
    assert (out[3].user_id, out[3].activity_date, out[3].event_name) == ("9", dt.date(2025, 11, 3), "app_open")
    assert (out[4].user_id, out[4].activity_date, out[4].reason) == (None, dt.date(2025, 11, 3), "missing_user")
    assert out[5].reason == "missing_user"
    for n in (6, 7, 8, 9, 10, 11, 12, 13, 15, 16):
        assert (out[n].reason, out[n].activity_date, out[n].user_id) == ("bad_time", None, "5"), n
    assert (out[14].user_id, out[14].activity_date, out[14].reason) == ("guest-3fa91c", dt.date(2024, 2, 29), None)


def test_clean_events_keep_first_arrival(spark):
    t = dt.datetime
    rows = [
        (1, 10, t(2025, 11, 1, 9), " Purchase", "ios", t(2025, 11, 1, 10), None),
        (1, 10, t(2025, 11, 1, 9), " Purchase", "ios", t(2025, 11, 2, 10), None),
        (2, None, t(2025, 11, 1, 9), "x", None, t(2025, 11, 1, 9), None),
        (3, 11, None, "x", None, t(2025, 11, 1, 9), None),
    ]
    schema = "event_id long, user_id long, event_time timestamp_ntz, event_name string, platform string, received_at timestamp_ntz, properties string"
    df = spark.createDataFrame(rows, schema)
    clean = clean_events(df).collect()
    assert len(clean) == 1 and clean[0].received_at == t(2025, 11, 1, 10) and clean[0].event_name == "purchase"
    assert sorted(r.reason for r in rejected_events(df).collect()) == ["null_time", "null_user"]
