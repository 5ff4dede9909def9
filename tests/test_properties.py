"""Property-based checks of the distributed building blocks against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxilake.operators.ordering import global_index, running_sums
from taxilake.operators.split import split_in_two

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    groups=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200)), min_size=1, max_size=60, unique_by=lambda t: t),
    block=st.integers(1, 9),
)
def test_split_in_two_matches_ranking(spark, groups, block):
    df = spark.createDataFrame(groups, "g string, pos bigint")
    got = sorted((r.g, r.pos, r.half) for r in split_in_two(df, ["g"], "pos", block).collect())
    expected = []
    for g in {g for g, _ in groups}:
        positions = sorted(p for gg, p in groups if gg == g)
        cut = len(positions) // 2
        expected += [(g, p, 0 if i < cut else 1) for i, p in enumerate(positions)]
    assert got == sorted(expected)


@SETTINGS
@given(values=st.lists(st.integers(-5, 5), min_size=1, max_size=80), parts=st.integers(1, 5))
def test_running_sums_match_prefix_sums(spark, values, parts):
    df = spark.createDataFrame(list(enumerate(values)), "k bigint, v bigint").repartition(parts)
    inc = sorted((r.k, r.s) for r in running_sums(df, [F.col("k")], {"s": F.col("v")}).collect())
    exc = sorted((r.k, r.s) for r in running_sums(df, [F.col("k")], {"s": F.col("v")}, inclusive=False).collect())
    total, expected_inc, expected_exc = 0, [], []
    for k, v in enumerate(values):
        expected_exc.append((k, total))
        total += v
        expected_inc.append((k, total))
    assert inc == expected_inc and exc == expected_exc


@SETTINGS
@given(keys=st.lists(st.integers(0, 10**6), min_size=1, max_size=80, unique=True), parts=st.integers(1, 6))
def test_global_index_is_rank(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    got = {r.k: r.i for r in global_index(df, [F.col("k")], "i").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\nXé-1')), max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(st.lists(FIELD, min_size=1, max_size=4), min_size=1, max_size=8),
    quote_all=st.booleans(),
    crlf=st.booleans(),
)
def test_csv_records_match_python_csv(spark, rows, quote_all, crlf):
    import csv
    import io

    from taxilake.sources.lookups import csv_records

    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="\n").writerows(rows)
    text = buf.getvalue()
    physical = text[:-1].split("\n") if text.endswith("\n") else text.split("\n")
    if crlf:
        # A carriage return before each line end belongs to no field.
        physical = [p + "\r" for p in physical]
    lines = spark.createDataFrame(list(enumerate(physical, start=1)), "line_no bigint, line string")
    got = [tuple(r)[1:] for r in csv_records(lines).orderBy("line_no").collect()]
    # Blank lines read as empty records and are skipped; a quoted empty field is a record.
    expected = [tuple((r + ["", "", ""])[:3]) for r in csv.reader(io.StringIO(text)) if r]
    assert got == expected


ID_VALUES = st.one_of(
    st.none(), st.just(float("nan")), st.just(float("inf")), st.just(-float("inf")), st.just(3.0e9), st.just(-2147483649.0),
    st.floats(min_value=-300, max_value=300, allow_nan=False), st.just(2147483647.0), st.just(-2147483648.0),
)
MONEY = st.one_of(st.none(), st.just(float("nan")), st.just(float("inf")), st.floats(min_value=-50, max_value=50, allow_nan=False))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(ID_VALUES, ID_VALUES, ID_VALUES, MONEY, st.one_of(st.none(), st.integers(0, 9))),
                     min_size=1, max_size=25))
def test_cleaning_rules_on_the_older_layout(spark, rows):
    import datetime as dt
    import math

    from taxilake.operators.cleaning import clean_trips

    t0 = dt.datetime(2024, 7, 1, 8, 0)
    schema = ("source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count bigint, trip_distance double, RatecodeID bigint, PULocationID double, DOLocationID double, "
              "payment_type double, tip_amount double, total_amount double")
    # Trips made up for the test in the older layout: ids and payment codes stored as doubles.
    raw = [("yellow_tripdata_2024-07.parquet", t0, t0, pc, 1.0, 1, pu, do, pay, tip, 9.0) for pu, do, pay, tip, pc in rows]
    got = sorted((r.PULocationID, r.DOLocationID, r.payment_type, r.tip_amount, r.passenger_count)
                 for r in clean_trips([spark.createDataFrame(raw, schema)]).collect())

    def to_int(v, bits):
        if v is None or math.isnan(v) or math.isinf(v):
            return None
        t = math.trunc(v)
        return t if -(2 ** (bits - 1)) <= t < 2 ** (bits - 1) else None

    expected = []
    for pu, do, pay, tip, pc in rows:
        ids = (to_int(pu, 32), to_int(do, 32), to_int(pay, 64))
        if None in ids or pc is None or tip is None or math.isnan(tip):
            continue
        expected.append((*ids, tip, float(pc)))
    assert got == sorted(expected)


PARTS = st.sampled_from(["source_month=202501", "source_month=", "source_month=2025x", "x", "_tmp", ".hid",
                         "a.parquet", "_b.parquet", ".c.parquet", "d.parquet.crc", "e.PARQUET", "f.parquet"])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(paths=st.lists(st.tuples(st.sampled_from(["/lake/warehouse/yellow_trips/", "/lake/warehouse/other/", "/lake/"]),
                                st.lists(PARTS, min_size=1, max_size=3)), min_size=1, max_size=30))
def test_data_file_rule(spark, paths):
    import datetime as dt
    import re

    from taxilake.operators.layout import data_files

    root = "/lake/warehouse/yellow_trips/"
    full = sorted({r + "/".join(parts) for r, parts in paths})

    def is_data_file(p):
        if not p.startswith(root):
            return False
        parts = p[len(root):].split("/")
        if len(parts) == 2 and not re.fullmatch(r"source_month=[0-9]+", parts[0]):
            return False
        return len(parts) in (1, 2) and not any(x.startswith(("_", ".")) for x in parts) and parts[-1].endswith(".parquet")

    listing = spark.createDataFrame([(p, 1, dt.datetime(2026, 1, 1)) for p in full], "path string, bytes bigint, modified_at timestamp_ntz")
    got = sorted(r.path for r in data_files(listing, root).collect())
    assert got == [p for p in full if is_data_file(p)]
