"""Zone lookup built from raw CSV lines, against Python's csv module on the same text."""

from __future__ import annotations

import csv
import io
import json
import os

import pandas as pd

from taxilake.operators.lookup_build import build_lookup, write_keyed_json
from taxilake.plans import zones
from taxilake.sources.lookups import read_keyed_json


def _records(lines):
    """(line_no, LocationID, Borough, Zone) of data records, by Python's csv reader, header skipped.

    A record's line number is that of its first physical line; a quoted field spanning lines
    consumes one more line per newline inside it.
    """
    lines = sorted(lines)
    numbers = [n for n, _ in lines]
    out, pos = [], 0
    for row in csv.reader(io.StringIO("\n".join(l for _, l in lines))):
        first = numbers[pos]
        pos += 1 + sum(f.count("\n") for f in row)
        if row:
            out.append((first, *(row + ["", "", ""])[:3]))
    return out[1:]


def _brute_lookup(data_dir):
    lines = pd.read_parquet(f"{data_dir}/zone_source_lines.parquet")
    recs = _records([(int(n), l[:-1] if l.endswith("\r") else l) for n, l in zip(lines.line_no, lines.line)])
    best = {}
    for n, key, b, z in recs:
        if key not in best or n > best[key][0]:
            best[key] = (n, b, z)
    return recs, best


def test_build_zone_lookup_round_trip(spark, data_dir):
    _, best = _brute_lookup(data_dir)
    got = {r.LocationID: (r.Borough, r.Zone) for r in zones.build_zone_lookup(spark, data_dir).collect()}
    assert got == {k: (b, z) for k, (_, b, z) in best.items()}


def test_zone_lookup_conflicts(spark, data_dir):
    recs, best = _brute_lookup(data_dir)
    by_id = {}
    for n, key, b, z in recs:
        by_id.setdefault(key, []).append((n, b, z))
    expected = sorted(
        (k, len(v), len({(b, z) for _, b, z in v}), max(n for n, _, _ in v))
        for k, v in by_id.items() if len({(b, z) for _, b, z in v}) > 1
    )
    assert sorted(tuple(r) for r in zones.zone_lookup_conflicts(spark, data_dir).collect()) == expected


def test_lookup_drift(spark, data_dir):
    _, best = _brute_lookup(data_dir)
    csv_side = {}
    for key, (n, b, z) in best.items():
        if key.isascii() and key.isdigit() and int(key) <= 2**31 - 1:
            k = int(key)
            if k not in csv_side or n > csv_side[k][0]:
                csv_side[k] = (n, b, z)
    json_side = {r.LocationID: (r.Borough, r.Zone) for r in zones.zone_dimension(spark, data_dir).collect()}
    expected = []
    for k in set(json_side) | set(csv_side):
        j = json_side.get(k)
        c = csv_side[k][1:] if k in csv_side else None
        if j is None:
            expected.append((k, "csv_only", None, None, *c))
        elif c is None:
            expected.append((k, "json_only", *j, None, None))
        elif j != c:
            expected.append((k, "changed", *j, *c))
    got = sorted(tuple(r) for r in zones.lookup_drift(spark, data_dir).collect())
    assert got == sorted(expected)


def test_hand_written_csv(spark, tmp_path):
    # Zone records made up for the test: quoting, a blank line, a negative id, a repeat and a multi-line field.
    text = [
        '"LocationID","Borough","Zone","extra"',
        '1,"EWR","first",x',
        "",
        "2,N/A,,x",
        '3,"Queens","A, ""B""",x\r',
        '-1,"Bronx","negative",x',
        '1,"EWR","later",x',
        '4,"Multi',
        'line",z',
    ]
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], "line_no bigint, line string")
    got = {tuple(r) for r in build_lookup(lines).collect()}
    assert got == {("1", "EWR", "later"), ("2", "N/A", ""), ("3", "Queens", 'A, "B"'), ("-1", "Bronx", "negative"),
                   ("4", "Multi\nline", "z")}
    out = str(tmp_path / "lookup")
    write_keyed_json(build_lookup(lines), out)
    doc = json.loads(open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]).read())
    assert doc["1"] == {"borough": "EWR", "zone": "later"}
    back = {tuple(r) for r in read_keyed_json(spark, out).collect()}
    assert back == got


def test_lookup_rows_round_trip(spark, data_dir, tmp_path):
    from taxilake.operators.lookup_build import write_lookup_rows
    from taxilake.tables import read_table

    lookup = build_lookup(read_table(spark, data_dir, "zone_source_lines"))
    out = str(tmp_path / "rows")
    write_lookup_rows(lookup, out)
    back = spark.read.schema("LocationID string, borough string, zone string").json(out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lookup.collect()))


def test_quotes_inside_fields_are_text(spark):
    """A quote opens a field only at its start (lines made up for the test)."""
    text = ['1,Queens,5" pipe', '2,"Kings\n",b"', '3,a"b"c,"x ""y"', '"4","p\nq"","" r",s', '5,"",""""', '6,end"\n7,"a\n\n"', "8,b,c"]
    lines = "\n".join(text).split("\n")
    frame = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    from taxilake.sources.lookups import csv_records

    got = [tuple(r)[1:] for r in csv_records(frame).orderBy("line_no").collect()]
    assert got == [tuple((r + ["", "", ""])[:3]) for r in csv.reader(io.StringIO("\n".join(lines))) if r]


def test_zone_change_impact(spark, data_dir):
    from taxilake.plans import tips, zones

    rows = zones.zone_change_impact(spark, data_dir).collect()
    present = {r.Borough: r.avg_tip for r in tips.avg_tip_by_borough(spark, data_dir).collect()}
    assert sum(r.trips_now for r in rows) == sum(r.trips_new for r in rows)
    assert {r.Borough for r in rows if r.trips_now} == set(present)
    assert all(str(r.avg_tip_now)[:9] == str(present[r.Borough])[:9] for r in rows if r.trips_now)
