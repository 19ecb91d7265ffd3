"""Typed events from feed lines.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from dyadflow.operators.feed_events import FIELDS, load_feed_folder, parse_events, unreadable_lines
from dyadflow.plans.feed import feed_events_load
from dyadflow.session import new_table_name
from dyadflow.sources.tables import read_table

GOOD = ["7", "1995-3-9", "Police", " Police ,,Government , Police", "Kesh", "said  ", "190", "-10.0", "Rebels", "", "", "12", "3", "Daily", "", "", "", "Kesh", "1", "-0.5"]


def line(**changes: str) -> str:
    return "\t".join(changes.get(name, value) for name, value in zip(FIELDS, GOOD))


def test_kinds_and_fields(spark):
    cases = {
        line(): "data", line(intensity=""): "data", line(event_date="Event Date"): "header", "x\tEvent Date": "header",
        line() + "\t": "field_count", "": "field_count", line(event_date="1995-02-30"): "bad_date", line(event_id=""): "bad_number",
        line(event_id="1.5"): "bad_number", line(intensity="1e3"): "bad_number", line(latitude=" 1"): "bad_number", line(longitude="1\r"): "bad_number",
        line(sentence_number="3000000000"): "bad_number", line(story_id="3000000000"): "data", line(longitude="5."): "bad_number",
    }
    lines = spark.createDataFrame([("a.tab", i, text) for i, text in enumerate(cases)], "file_name string, line_no bigint, line string")
    parsed = parse_events(lines)
    rows = {r["line"]: r for r in parsed.collect()}
    assert {text: r["kind"] for text, r in rows.items()} == cases
    first = rows[line()]
    assert (first["event_id"], first["event_date"], first["source_sectors"], first["target_sectors"]) == (7, dt.date(1995, 3, 9), ["Police", "Government", "Police"], [])
    assert (first["event_text"], first["target_country"], first["intensity"], first["longitude"]) == ("said  ", "", -10.0, -0.5)
    assert unreadable_lines(parsed).count() == sum(kind not in ("header", "data") for kind in cases.values())


def test_a_folder_becomes_two_tables(spark, tmp_path):
    (tmp_path / "a.tab").write_text("\n".join([line(event_date="Event Date"), line(), line(city="Old"), line(event_id="8")]) + "\n")
    (tmp_path / "b.tab").write_text("\n".join([line(city="First"), line(city="Last"), "broken"]) + "\n")
    (tmp_path / "c.txt").write_text(line(event_id="9") + "\n")
    events, rejects = new_table_name("events"), new_table_name("rejects")
    load_feed_folder(spark, str(tmp_path), events, rejects)
    assert sorted((r["event_id"], r["city"]) for r in spark.table(events).collect()) == [(7, "Last"), (8, "")]
    assert [(r["file_name"][-5:], r["line_no"], r["reason"]) for r in spark.table(rejects).collect()] == [("b.tab", 3, "field_count")]


def test_table_equals_plain_reading(spark, small_dir):
    best = {}
    for r in read_table(spark, small_dir, "event_lines").collect():
        f = r["line"].split("\t")
        if len(f) != 20 or f[1] == "Event Date" or not re.fullmatch("-?[0-9]+", f[0]):
            continue
        try:
            day = dt.date(*map(int, re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", f[1]).groups()))
        except (AttributeError, ValueError):
            continue
        if all(re.fullmatch("(-?[0-9]+)?", f[i]) for i in (11, 12)) and all(re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?)?", f[i]) for i in (7, 18, 19)):
            key = (r["file_name"], r["line_no"])
            if int(f[0]) not in best or key > best[int(f[0])][0]:
                best[int(f[0])] = key, (day, f[5], float(f[7]) if f[7] else None, [p.strip() for p in f[9].split(",") if p.strip()], f[17])
    got = {r["event_id"]: ((r["event_date"], r["event_text"], r["intensity"], r["target_sectors"], r["location_country"]), r["file_name"]) for r in feed_events_load(spark, small_dir).collect()}
    assert got == {i: (fields, key[0]) for i, (key, fields) in best.items()}
