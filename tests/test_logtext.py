"""Log text: the Spark parser against a plain Python parser, and lossless writing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sessionlens.plans import ingest
from sessionlens.schema import ACCESS_LOG_SCHEMA, LOG_COLUMNS
from sessionlens.sources.tables import new_run_folder

NUMERIC = {
    "request_processing_time": float,
    "backend_processing_time": float,
    "response_processing_time": float,
    "elb_status_code": int,
    "backend_status_code": int,
    "received_bytes": int,
    "sent_bytes": int,
}


def _fields(line: str) -> list[str]:
    """Split on single spaces; a double-quoted field (backslash escapes) is one field."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n and line[j] != '"':
                j += 2 if line[j] == "\\" else 1
            j = min(j + 1, n)
            while j < n and line[j] != " ":
                j += 1
        else:
            j = line.find(" ", i)
            j = n if j < 0 else j
        out.append(line[i:j])
        if j >= n:
            return out
        i = j + 1


def _text(field: str):
    if field == '""':
        return None
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        inner, out, k = field[1:-1], [], 0
        while k < len(inner):
            if inner[k] == "\\" and k + 1 < len(inner):
                out.append(inner[k + 1])
                k += 2
            else:
                out.append(inner[k])
                k += 1
        return "".join(out)
    return field


def _time(field: str):
    try:
        if not field.endswith("Z") or "T" not in field:
            return None
        return dt.datetime.fromisoformat(field[:-1] + "+00:00").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _number(field: str, kind):
    try:
        return kind(field) if kind is int else float(field)
    except ValueError:
        return None


def parse_line(line: str):
    fields = _fields(line)
    row, bad = [], False
    for i, name in enumerate(LOG_COLUMNS):
        raw = fields[i] if i < len(fields) else None
        if raw is None:
            value = None
        elif name == "request_timestamp":
            value = _time(raw)
        elif name in NUMERIC:
            value = _number(raw, NUMERIC[name])
        else:
            value = _text(raw)
        if raw is not None and value is None and (name == "request_timestamp" or name in NUMERIC):
            bad = True
        row.append(value)
    return tuple(row), bad or len(fields) != 15


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_parser_matches_plain_python(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    lines = spark.read.parquet(os.path.join(data_dir, "log_lines.parquet"))
    parsed = ingest.parse_numbered_lines(lines).orderBy("file_name", "line_no").collect()
    raw = lines.where(F.length(F.trim("line")) > 0).orderBy("file_name", "line_no").collect()
    assert len(parsed) == len(raw)
    for got, src in zip(parsed, raw):
        expected, corrupt = parse_line(src["line"])
        values = tuple(
            got[c].replace(tzinfo=None) if isinstance(got[c], dt.datetime) else got[c] for c in LOG_COLUMNS
        )
        assert values == expected, src["line"]
        assert got["corrupt"] == corrupt, src["line"]


def test_blank_lines_give_no_row(spark):
    lines = spark.createDataFrame([("f", 1, ""), ("f", 2, "   "), ("f", 3, "x")], "file_name string, line_no long, line string")
    assert ingest.parse_numbered_lines(lines).count() == 1


# Made-up lines for the test, with the fields expected of each.
HAND_LINES = [
    (
        '2024-01-01T00:00:01.123456Z lb-a 192.0.2.1:1000 10.1.0.1:80 0.25 0.5 0.25 200 200 10 90 "GET http://example.com/a HTTP/1.1" "AgentA/1.0 (X11; Linux)" - -',
        (dt.datetime(2024, 1, 1, 0, 0, 1, 123456), "lb-a", "192.0.2.1:1000", "10.1.0.1:80", 0.25, 0.5, 0.25, 200, 200, 10, 90, "GET http://example.com/a HTTP/1.1", "AgentA/1.0 (X11; Linux)", "-", "-"),
        False,
    ),
    (
        '2024-01-01T00:00:02.123456Z lb-a 192.0.2.1:1000 - -1 -1 -1 504 0 0 0 "GET http://example.com/a HTTP/1.1" "-" - -',
        (dt.datetime(2024, 1, 1, 0, 0, 2, 123456), "lb-a", "192.0.2.1:1000", "-", -1.0, -1.0, -1.0, 504, 0, 0, 0, "GET http://example.com/a HTTP/1.1", "-", "-", "-"),
        False,
    ),
    (
        '2024-01-01T00:00:03.123456Z lb-a 192.0.2.1:1000 10.1.0.1:80 0.25 0.5 0.25 - - 10 90 "- - - " "-" - -',
        (dt.datetime(2024, 1, 1, 0, 0, 3, 123456), "lb-a", "192.0.2.1:1000", "10.1.0.1:80", 0.25, 0.5, 0.25, None, None, 10, 90, "- - - ", "-", "-", "-"),
        True,
    ),
    (
        '2024-01-01T00:00:04.123456Z lb-a 192.0.2.1:1000 10.1.0.1:80 0.25 0.5 0.25 200 200 10 90 "GET /a HTTP/1.1" "" - -',
        (dt.datetime(2024, 1, 1, 0, 0, 4, 123456), "lb-a", "192.0.2.1:1000", "10.1.0.1:80", 0.25, 0.5, 0.25, 200, 200, 10, 90, "GET /a HTTP/1.1", None, "-", "-"),
        False,
    ),
    (
        "2024-01-01T00:00:05.123456Z lb-a 192.0.2.1:1000 10.1.0.1:80",
        (dt.datetime(2024, 1, 1, 0, 0, 5, 123456), "lb-a", "192.0.2.1:1000", "10.1.0.1:80", *[None] * 11),
        True,
    ),
    (
        '2024-01-01T00:00:06.123456Z lb-a c b 0.25 0.5 0.25 200 200 10 90 "GET /a HTTP/1.1" "A" - - extra',
        (dt.datetime(2024, 1, 1, 0, 0, 6, 123456), "lb-a", "c", "b", 0.25, 0.5, 0.25, 200, 200, 10, 90, "GET /a HTTP/1.1", "A", "-", "-"),
        True,
    ),
    (
        'not-a-time lb-a c b 0.25 0.5 0.25 200 200 10 90 "GET /a HTTP/1.1" "A" - -',
        (None, "lb-a", "c", "b", 0.25, 0.5, 0.25, 200, 200, 10, 90, "GET /a HTTP/1.1", "A", "-", "-"),
        True,
    ),
    (
        '2024-01-01T00:00:08.123456Z lb-a c b 0.25 0.5 0.25 200 200 10 90 "GET /a HTTP/1.1" "A \\"x\\" B" - -',
        (dt.datetime(2024, 1, 1, 0, 0, 8, 123456), "lb-a", "c", "b", 0.25, 0.5, 0.25, 200, 200, 10, 90, "GET /a HTTP/1.1", 'A "x" B', "-", "-"),
        False,
    ),
    # Cut right after a backslash inside the agent: the open quote is one field.
    (
        '2024-01-01T00:00:09.123456Z lb-a c b 0.25 0.5 0.25 200 200 10 90 "GET /a HTTP/1.1" "Moz (X11; \\',
        (dt.datetime(2024, 1, 1, 0, 0, 9, 123456), "lb-a", "c", "b", 0.25, 0.5, 0.25, 200, 200, 10, 90, "GET /a HTTP/1.1", '"Moz (X11; \\', None, None),
        True,
    ),
    # A leading space opens with an empty first field.
    (" lb-a c", (None, "lb-a", "c", *[None] * 12), True),
    # Text straight after a closing quote stays with its field.
    (
        '2024-01-01T00:00:10.123456Z lb-a c b 0.25 0.5 0.25 200 200 10 90 "GET /a HTTP/1.1" "A"junk - -',
        (dt.datetime(2024, 1, 1, 0, 0, 10, 123456), "lb-a", "c", "b", 0.25, 0.5, 0.25, 200, 200, 10, 90, "GET /a HTTP/1.1", '"A"junk', "-", "-"),
        False,
    ),
]


def test_hand_checked_lines(spark):
    lines = spark.createDataFrame([("f", i, x[0]) for i, x in enumerate(HAND_LINES)], "file_name string, line_no long, line string")
    for got in ingest.parse_numbered_lines(lines).collect():
        line, expected, corrupt = HAND_LINES[got["line_no"]]
        assert tuple(got[c] for c in LOG_COLUMNS) == expected, line
        assert got["corrupt"] == corrupt, line
    bad = {r["line_no"] for r in ingest.corrupt_lines(lines).collect()}
    assert bad == {i for i, x in enumerate(HAND_LINES) if x[2]}


def test_quarantine_splits_each_line_once(spark):
    lines = spark.createDataFrame([("f", 1, "x")], "file_name string, line_no long, line string")
    plan = ingest.corrupt_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def _odd_log(spark):
    # Made-up rows for the test: quotes, backslashes, empty and '-' values, NULLs, Unicode, spaces.
    ts = dt.datetime(2026, 5, 4, 1, 2, 3, 456789)
    rows = [
        (ts, "lb", "10.0.0.1:80", "-", -1.0, -1.0, -1.0, 503, None, 0, 0, "GET http://a.test/ä HTTP/1.1", '  Agent "x" \\ y  ', "-", "-"),
        (None, "lb b", None, None, None, 0.000123, 1e-7, None, 404, None, 5, None, None, None, ""),
        (ts, "", "2001:db8::1:443", "10.1.1.1:80", 0.1, 0.2, 0.3, 200, 200, 10, 20, "- - - ", "", "CIPHER", "TLSv1.2"),
        (ts, "lb", "10.0.0.2:1", "b:1", 1.5, 2.5, 3.5, 200, 200, 1, 2, "---", "-", '"quoted"', "x\\"),
    ]
    return spark.createDataFrame(rows, ACCESS_LOG_SCHEMA)


def test_ingest_writes_table_and_quarantine(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "log_lines.parquet"))
    root = new_run_folder(spark, "test-ingest")
    result = ingest.ingest_lines(spark, lines, f"{root}/table", f"{root}/quarantine")
    nonblank = lines.where(F.length(F.trim("line")) > 0)
    assert result.rows_read == nonblank.count()
    quarantined = spark.read.parquet(result.quarantine_path)
    assert quarantined.count() == result.rows_quarantined > 0
    assert quarantined.join(lines, ["file_name", "line_no", "line"], "left_anti").count() == 0
    assert quarantined.subtract(ingest.corrupt_lines(lines)).count() == 0
