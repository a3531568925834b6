"""Property tests: the text readers against small Python models of their rules, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.functions.dates import lenient_date
from staylens.functions.text import is_id, lenient_integer, to_number

SETTINGS = settings(
    max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

# Text made of the characters that matter to the readers, so that near-misses are common.
day_text = st.text(alphabet="0123456789- \t/x:", max_size=14)
day_like = st.builds(
    lambda lead, y, m, d, tail: f"{lead}{y}-{m}-{d}{tail}",
    st.sampled_from(["", " ", "\t", "  ", "x"]),
    st.from_regex(r"[0-9]{1,5}", fullmatch=True),
    st.from_regex(r"[0-9]{1,3}", fullmatch=True),
    st.from_regex(r"[0-9]{1,3}", fullmatch=True),
    st.sampled_from(["", " 14:00", "T", "0", "-1", "x"]),
)
number_text = st.one_of(
    st.text(alphabet="0123456789+-.eE NaInfity,", max_size=10),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers().map(str),
)
integer_text = st.one_of(
    st.text(alphabet="0123456789+-. \ta", max_size=8),
    st.integers(min_value=-(2**40), max_value=2**40).map(lambda i: f" {i}.5 "),
)


def _date_ordinal(text: str | None) -> int | None:
    """Proleptic Gregorian day number of the lenient date, possibly below 1 (before year 1)."""
    if text is None:
        return None
    m = re.match(r"[ \t]*([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", text)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    if y < 1:
        return None
    months = y * 12 + (mo - 1)
    year, month = months // 12, months % 12 + 1
    # Python dates cover years 1-9999 only; shift by 400-year cycles (146097 days each) to count.
    cycles = 0
    while year < 1:
        year, cycles = year + 400, cycles - 1
    while year > 9999:
        year, cycles = year - 400, cycles + 1
    return dt.date(year, month, 1).toordinal() + cycles * 146097 + d - 1


def model_date(text: str | None) -> dt.date | None:
    ordinal = _date_ordinal(text)
    return None if ordinal is None else dt.date.fromordinal(ordinal)


def _representable(text: str | None) -> bool:
    # Python dates run from year 1 to 9999; texts whose date falls outside cannot be compared here.
    ordinal = _date_ordinal(text)
    return ordinal is None or 1 <= ordinal <= dt.date.max.toordinal()


def model_number(text: str | None) -> float | None:
    if text is None:
        return None
    m = re.fullmatch(
        r"[ \t\n\x0b\f\r]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity))[ \t\n\x0b\f\r]*",
        text,
    )
    if not m:
        return None
    core = m.group(1)
    if core.lstrip("+-") == "NaN":
        return math.nan
    return float(core)


def model_integer(text: str | None) -> int | None:
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def _values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in df.select("i", expr("t")).orderBy("i").collect()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@SETTINGS
@given(st.lists(st.one_of(day_text, day_like, st.none()), min_size=1, max_size=60))
def test_lenient_date_follows_the_rule(spark, texts):
    texts = [t for t in texts if _representable(t)] or [None]
    got = _values(spark, texts, lenient_date)
    assert got == [model_date(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(number_text, st.none()), min_size=1, max_size=60))
def test_numbers_follow_the_rule(spark, texts):
    got = _values(spark, texts, to_number)
    want = [model_number(t) for t in texts]
    assert all(_same(a, b) for a, b in zip(got, want)), list(zip(texts, got, want))


@SETTINGS
@given(st.lists(st.one_of(integer_text, st.none()), min_size=1, max_size=60))
def test_lenient_integers_follow_the_rule(spark, texts):
    got = _values(spark, texts, lambda c: lenient_integer(c, "bigint"))
    assert got == [model_integer(t) for t in texts], list(zip(texts, got))


@SETTINGS
@given(st.lists(st.one_of(st.text(alphabet="0123456789+- x", max_size=21), st.none()), min_size=1, max_size=60))
def test_ids_are_signed_digits_that_fit(spark, texts):
    got = _values(spark, texts, is_id)

    def model(t):
        if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
            return False
        return -(2**63) <= int(t) < 2**63

    assert got == [model(t) for t in texts]


def test_latest_tables_ignore_row_order_and_partitioning(spark, data_root):
    from compare import spark_rows
    from pyspark.sql import functions as F

    from staylens.operators import latest
    from staylens.sources.tables import read_hotel_topic, read_weather_topic

    folder = f"{data_root}/odd"
    for read, build in ((read_weather_topic, latest.latest_weather), (read_hotel_topic, latest.latest_hotels)):
        messages = read(spark, folder)
        shuffled = messages.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
        assert spark_rows(build(shuffled)) == spark_rows(build(messages.coalesce(1)))


# Hotel lines built from pieces that exercise the repair: commas in names and addresses,
# missing or non-numeric coordinates, empty geohashes, bad ids. Made up for the test.
_piece = st.sampled_from(["Inn", "Harbor, The", "Main St", "12 Elm St,7", "A, B, C", "", " x ", "NA", "5", "-3.5"])
_number = st.sampled_from(["25", "-3.5", "1e3", "NA", "", " 7 ", "NaN", "x"])
hotel_line = st.builds(
    lambda i, name, country, city, addr, lon, lat, gh: ",".join([i, name, country, city, addr, lon, lat, gh]),
    st.sampled_from(["12", "+7", "x2000", "", "99999999999999999999"]),
    _piece, st.sampled_from(["PL", "A,B"]), _piece, _piece, _number, _number,
    st.sampled_from(["u3k6v", "", "gh\r"]),
)


def model_hotel(line: str):
    """The hotel rule in plain Python: (id, name, country, city, address, lon, lat, geohash) or None."""
    if line is None or line == "":
        return None
    parts = line.split(",", 7)
    if len(parts) < 8:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", parts[0]) or not -(2**63) <= int(parts[0]) < 2**63:
        return None
    lon, lat = model_number(parts[5]), model_number(parts[6])
    if lon is not None and lat is not None:
        return (int(parts[0]), parts[1], parts[2], parts[3], parts[4], lon, lat, parts[7])
    t = line.split(",")
    lon, lat = model_number(t[-3]), model_number(t[-2])
    if lon is None or lat is None:
        return None
    return (int(parts[0]), parts[1], parts[2], parts[3], parts[4] + t[-4], lon, lat, t[-1])


@SETTINGS
@given(st.lists(hotel_line, min_size=1, max_size=40))
def test_hotel_lines_follow_the_rule(spark, lines):
    from builders import topic

    from staylens.operators.records import HOTEL_COLUMNS, parse_hotels

    t = topic(spark, [(0, i, f"header\n{line}\n") for i, line in enumerate(lines)])
    got = {r["offset"]: r for r in parse_hotels(t).collect()}
    for i, line in enumerate(lines):
        want = model_hotel(line)
        row = got[i]
        if want is None:
            assert row["rejected"], line
            continue
        assert not row["rejected"], line
        values = tuple(row[c] for c in HOTEL_COLUMNS)
        assert all(_same(a, b) for a, b in zip(values, want)), (line, values, want)


weather_value = st.builds(
    lambda i, d, tmp, tail: f"{i},{d},{tmp}{tail}",
    st.sampled_from(["12", " 12", "+3", "x", "", "hotel_id"]),
    st.sampled_from(["2016-01-05", "2016-1-5", "", "wthr_date"]),
    st.sampled_from(["5.2", "-0.0", "0", "NaN", "", "avg_tmp", " 7 ", "1e2"]),
    st.sampled_from(["", ",1", "\r\n", ","]),
)


def model_weather(value: str):
    parts = value.split(",", 2)
    if len(parts) < 3 or not re.fullmatch(r"[+-]?[0-9]+", parts[0]):
        return None
    tmp = model_number(parts[2])
    return None if tmp is None else (int(parts[0]), parts[1], tmp)


@SETTINGS
@given(st.lists(st.one_of(weather_value, st.just("no commas")), min_size=1, max_size=40))
def test_weather_messages_follow_the_rule(spark, values):
    from builders import topic

    from staylens.operators.records import parse_weather

    got = {r["offset"]: r for r in parse_weather(topic(spark, [(0, i, v) for i, v in enumerate(values)])).collect()}
    for i, value in enumerate(values):
        want, row = model_weather(value), got[i]
        if want is None:
            assert row["rejected"], value
        else:
            assert not row["rejected"], value
            have = (row["hotel_id"], row["wthr_date"], row["avg_tmp"])
            assert all(_same(a, b) for a, b in zip(have, want)), (value, have, want)
