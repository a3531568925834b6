"""Edge cases of message parsing: record lines, fields, numbers, hotel repair and weather messages.

Every message and booking below is made up for the test; many are deliberately malformed.
"""

from __future__ import annotations

import math

from builders import bookings, topic
from pyspark.sql import functions as F

from staylens.functions.text import is_id, lenient_integer, to_number
from staylens.operators import latest, quality, records


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_record_line_is_second_line(spark):
    t = topic(
        spark,
        [
            (0, 1, "h\nrow\n"),
            (0, 2, "h\nr1\nr2\n"),
            (0, 3, "h\r\nrow\r\n"),
            (0, 4, "h\nrow"),
            (0, 5, "row"),
            (0, 6, "h\n\n"),
            (0, 7, None),
        ],
    )
    got = {k: r["line"] for k, r in _by_offset(records.extract_record_line(t)).items()}
    assert got == {1: "row", 2: "r1", 3: "row\r", 4: None, 5: None, 6: "", 7: None}


def test_split_fields_keeps_remainder_and_quotes(spark):
    t = topic(
        spark,
        [
            (0, 1, "h\na,b,c,d,e,f,g,h,i,j\n"),
            (0, 2, 'h\n1,"x, y",c,d,e,f,g,h\n'),
            (0, 3, "h\n1,2,3\n"),
            (0, 4, "h\n,,,,,,,\n"),
        ],
    )
    got = {k: r["fields"] for k, r in _by_offset(records.split_fields(t)).items()}
    assert got[1] == ["a", "b", "c", "d", "e", "f", "g", "h,i,j"]
    assert got[2] == ["1", '"x', ' y"', "c", "d", "e", "f", "g,h"]
    assert got[3] is None
    assert got[4] == [""] * 8


def test_empty_missing_and_well_formed_hotel_lines(spark):
    t = topic(spark, [(0, 1, "h\n\n"), (0, 2, None), (0, 3, "h\n4711,Sea View,PT,Porto,Rua Nova 3,-8.61,41.15,ez3f5\n")])
    got = _by_offset(records.parse_hotels(t))
    assert got[1]["rejected"] and got[1]["hotel_id"] is None
    assert got[2]["rejected"]
    good = got[3]
    assert not good["rejected"]
    assert (good["hotel_id"], good["name"], good["country"], good["city"], good["address"]) == (
        4711, "Sea View", "PT", "Porto", "Rua Nova 3"
    )
    assert (good["longitude"], good["latitude"], good["geoHash"]) == (-8.61, 41.15, "ez3f5")
    assert good["repaired"] is False and good["extra_commas"] == 0


def test_hotel_repair_quirks(spark):
    lines = {
        13: "13,h,blr,minsk,Main St, Apt B,25,12,ggwc",
        14: "14,h,blr,minsk,A,B,C,25,12,ggwc",
        15: "15,h,blr,minsk,Main St,7,25,12,ggwc",
        16: "16,Inn, The,blr,minsk,addr,25,12,ggwc",
        17: '17,h,blr,minsk,"A, B",25,12,ggwc',
        20: "20,h,blr,minsk,addr,25,12,",
    }
    t = topic(spark, [(0, k, f"h\n{v}\n") for k, v in lines.items()])
    got = _by_offset(records.parse_hotels(t))
    expect = {
        13: ("h", "Main St Apt B", 25.0, 12.0, "ggwc", True),
        14: ("h", "AC", 25.0, 12.0, "ggwc", True),
        15: ("h", "Main St", 7.0, 25.0, "12,ggwc", False),
        16: ("Inn", "minskaddr", 25.0, 12.0, "ggwc", True),
        17: ("h", '"A B"', 25.0, 12.0, "ggwc", True),
        20: ("h", "addr", 25.0, 12.0, "", False),
    }
    for k, e in expect.items():
        r = got[k]
        assert not r["rejected"], k
        assert (r["name"], r["address"], r["longitude"], r["latitude"], r["geoHash"], r["repaired"]) == e, k
    assert got[14]["extra_commas"] == 2
    assert got[16]["country"] == " The"


def test_hotel_rejections_have_reasons(spark):
    lines = ["18,h,blr,minsk,addr,NA,NA,ggwc", "19,h,blr", "x,h,blr,minsk,addr,25,12,ggwc"]
    t = topic(spark, [(0, i, f"h\n{v}\n") for i, v in enumerate(lines)] + [(0, 9, None)])
    parsed = records.parse_hotels(t)
    assert parsed.where("rejected").count() == 4
    assert parsed.where("rejected and hotel_id is not null").count() == 0
    q = quality.rejected_messages(t, "hotel_topic", quality.hotel_reject_reason())
    reasons = {r["offset"]: r["reason"] for r in q.collect()}
    assert set(reasons) == {0, 1, 2, 9}
    assert all(reasons.values())


def test_repair_candidates(spark):
    t = topic(
        spark,
        [
            (0, 1, "h\n13,h,blr,minsk,Main St, Apt B,25,12,ggwc\n"),
            (0, 2, "h\n18,h,blr,minsk,addr,NA,NA,ggwc\n"),
            (0, 3, "h\n12,hotel,blr,minsk,addr,25,12,ggwc\n"),
            (0, 4, "h\nx,h,blr,minsk,a,b,25,12,ggwc\n"),
        ],
    )
    got = _by_offset(records.repair_hotels(t))
    assert set(got) == {1, 2}
    assert got[1]["ok"] and got[1]["address"] == "Main St Apt B"
    assert not got[2]["ok"] and got[2]["longitude"] is None and got[2]["geoHash"] == "ggwc"


def test_numbers_and_ids(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["1", " -2.5e3 ", "NaN", "-Infinity", "5.", ".5", "1d", "NA", "", None, "1,2"]],
        "v string",
    )
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got[:2] == [1.0, -2500.0] and math.isnan(got[2]) and got[3] == -math.inf
    assert got[4:6] == [5.0, 0.5]
    assert got[6:] == [None] * 5
    ids = spark.createDataFrame(
        [(v,) for v in ["2000000000001", "+7", " 7", "7 ", "9223372036854775808", "x1", None]], "v string"
    )
    assert [r[0] for r in ids.select(is_id("v")).collect()] == [True, True, False, False, False, False, False]


def test_lenient_integers(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["2", "2.0", " 2.7 ", "-3", "", "a", None, "99999999999", ".5", "2.x"]], "v string"
    )
    got = [r[0] for r in df.select(lenient_integer("v", "int")).collect()]
    assert got == [2, 2, 2, -3, None, None, None, None, None, None]


def test_weather_messages(spark):
    t = topic(
        spark,
        [
            (0, 1, "1,2016-01-10,0.1"),
            (0, 2, "1,2016-1-10,5"),
            (0, 3, "1,2016-01-10,5,extra"),
            (0, 4, "hotel_id,wthr_date,avg_tmp"),
            (0, 5, " 1,2016-01-10,5"),
            (0, 6, "1,2016-01-10,"),
            (0, 7, "1,2016-01-10,NaN"),
            (0, 8, None),
        ],
    )
    got = _by_offset(records.parse_weather(t))
    assert not got[1]["rejected"] and got[1]["avg_tmp"] == 0.1
    assert got[2]["wthr_date"] == "2016-1-10"
    assert [got[k]["rejected"] for k in (3, 4, 5, 6, 8)] == [True] * 5
    assert math.isnan(got[7]["avg_tmp"])


def test_latest_uses_partition_then_offset_not_timestamp(spark):
    t = topic(
        spark,
        [
            (0, 5, "1,2016-01-10,5", "2016-01-11 00:00:00"),
            (0, 9, "1,2016-01-10,-1", "2016-01-10 00:00:00"),
            (1, 2, "2,2016-01-10,3", "2016-01-12 00:00:00"),
            (0, 7, "2,2016-01-10,4", "2016-01-13 00:00:00"),
            (0, 8, "2,2016-01-10,bad", "2016-01-14 00:00:00"),
        ],
    )
    got = {r["hotel_id"]: r["avg_tmp"] for r in latest.latest_weather(t).collect()}
    assert got == {1: -1.0, 2: 3.0}


def test_cast_bookings_flags_unreadable_rows(spark):
    b = bookings(
        spark,
        [
            {"id": "1", "hotel_id": "7.0", "srch_children_cnt": "2.0"},
            {"id": "2", "hotel_id": "", "srch_children_cnt": "1"},
            {"id": "3", "hotel_id": "7", "srch_children_cnt": None},
            {"id": "4", "hotel_id": None},
        ],
    )
    got = {r["id"]: r for r in records.cast_bookings(b).collect()}
    assert got[1]["hotel_id"] == 7 and got[1]["srch_children_cnt"] == 2 and not got[1]["rejected"]
    assert got[2]["rejected"] and got[2]["hotel_id"] is None
    assert got[3]["rejected"] and got[3]["hotel_id"] == 7
    assert got[4]["rejected"]
    reasons = quality.rejected_bookings(b).orderBy("record").collect()
    assert [r["record"] for r in reasons] == ["2", "3", "4"]
    assert reasons[0]["partition"] is None and "hotel_id" in reasons[0]["reason"]


def test_decode_replaces_invalid_bytes(spark):
    # Deliberately invalid UTF-8, made up for the test.
    df = spark.createDataFrame([(bytearray(b"a\xffb\r\n"),), (None,)], "value binary")
    got = [r[0] for r in df.select(F.make_valid_utf8(F.col("value").cast("string"))).collect()]
    assert got == ["a�b\r\n", None]
