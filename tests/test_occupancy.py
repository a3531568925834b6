"""Jobs on whole stays against plain Python versions, on random and on chosen rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from builders import bookings, topic

from staylens.operators import climate, intervals, latest, stays

DAY = dt.timedelta(days=1)
START = dt.date(2016, 2, 20)


def _random_stays(seed: int, n: int) -> list[dict]:
    """Bookings of few guests and hotels in a short time, so that many touch, overlap or repeat."""
    chosen = random.Random(seed)
    rows = []
    for _ in range(n):
        check_in = START + chosen.randint(0, 60) * DAY
        rows.append(
            {
                "hotel_id": str(chosen.randint(1, 3)),
                "user_id": chosen.choice(["a", "b", "A", "", None]),
                "srch_ci": check_in.isoformat(),
                "srch_co": (check_in + chosen.choice([-1, 0, 1, 1, 2, 3, 30, 31]) * DAY).isoformat(),
                "srch_rm_cnt": chosen.choice(["1", "2.0", "", None, "many"]),
            }
        )
    return rows + rows[::7]


def _nights(row: dict) -> list[dt.date]:
    first, last = dt.date.fromisoformat(row["srch_ci"]), dt.date.fromisoformat(row["srch_co"])
    n = (last - first).days
    return [first + i * DAY for i in range(n)] if 1 <= n <= 30 else []


def test_merged_stays_equal_pairwise_merging(spark):
    rows = _random_stays(1, 90)
    merged = defaultdict(list)
    for row in rows:
        if _nights(row) and row["user_id"] is not None:
            found = [dt.date.fromisoformat(row["srch_ci"]), dt.date.fromisoformat(row["srch_co"]), 1]
            kept = merged[int(row["hotel_id"]), row["user_id"]]
            while touching := [s for s in kept if s[0] <= found[1] and found[0] <= s[1]]:
                kept.remove(touching[0])
                found = [min(found[0], touching[0][0]), max(found[1], touching[0][1]), found[2] + touching[0][2]]
            kept.append(found)
    expected = sorted((*guest, *stay) for guest, kept in merged.items() for stay in kept)
    got = intervals.merged_stays(bookings(spark, rows)).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected
    assert all(r["nights"] == (r["check_out"] - r["check_in"]).days for r in got)


def test_merged_stays_touching_nested_repeated_and_apart(spark):
    stay = lambda ci, co, user="g": {"user_id": user, "srch_ci": ci, "srch_co": co}
    rows = [
        stay("2016-01-01", "2016-01-20"), stay("2016-1-5", "2016-01-07"), stay("2016-01-20", "2016-02-05"),
        stay("2016-02-06", "2016-02-07"), stay("2016-02-06", "2016-02-07"), stay("2015-12-31", "2016-01-01", "h"),
    ]
    got = {(r["user_id"], str(r["check_in"])): r for r in intervals.merged_stays(bookings(spark, rows)).collect()}
    assert len(got) == 3
    long = got["g", "2016-01-01"]
    assert (str(long["check_out"]), long["bookings"], long["nights"], long["label"]) == ("2016-02-05", 3, 35, "ERRONEOUS_DATA")
    assert (got["g", "2016-02-06"]["bookings"], got["g", "2016-02-06"]["stay_type"]) == (2, 1)
    assert intervals.merged_stays(bookings(spark, [stay(None, "2016-01-02")])).isEmpty()


def test_nightly_occupancy_equals_counting_and_keeps_its_laws(spark):
    rows = _random_stays(2, 120)
    in_house, arrivals, rooms = Counter(), Counter(), Counter()
    for row in rows:
        for i, night in enumerate(_nights(row)):
            key = int(row["hotel_id"]), night
            in_house[key] += 1
            arrivals[key] += i == 0
            rooms[key] += {"1": 1, "2.0": 2}.get(row["srch_rm_cnt"], 0)
    got = intervals.nightly_occupancy(bookings(spark, rows)).collect()
    assert {(r["hotel_id"], r["night"]): tuple(r)[2:] for r in got} == {
        k: (n, arrivals[k], rooms[k]) for k, n in in_house.items()
    }
    for hotel in (1, 2, 3):
        own = [_nights(r) for r in rows if r["hotel_id"] == str(hotel) and _nights(r)]
        assert sum(r["stays"] for r in got if r["hotel_id"] == hotel) == sum(map(len, own))
        assert sum(r["arrivals"] for r in got if r["hotel_id"] == hotel) == len(own)


def _readings(seed: int) -> list[tuple[int, int, str]]:
    chosen = random.Random(seed)
    rows = []
    for offset in range(150):
        day = START + chosen.randint(0, 90) * DAY
        text = chosen.choice([f"{day}", f"{day.year}-{day.month}-{day.day}"])
        rows.append((chosen.randint(0, 1), offset, f"{chosen.randint(1, 3)},{text},{chosen.choice(['-1.5', '0', '2.25', 'NaN', '7'])}"))
    return rows


def test_weather_over_stays_equals_looking_up_each_day(spark):
    rows, messages = _random_stays(3, 80), _readings(4)
    latest_reading = {}
    for _, _, value in sorted(messages):
        hotel, day, degrees = value.split(",")
        latest_reading[int(hotel), dt.date(*map(int, day.split("-")))] = float(degrees)
    expected = Counter()
    for row in rows:
        if _nights(row):
            days = [*_nights(row), dt.date.fromisoformat(row["srch_co"])]
            read = [latest_reading.get((int(row["hotel_id"]), d), math.nan) for d in days]
            known = [t for t in read if not math.isnan(t)]
            mean = round(sum(known) / len(known), 9) if known else None
            trend = None if math.isnan(read[-1] - read[0]) else read[-1] - read[0]
            expected[row["srch_ci"], row["srch_co"], len(known), sum(t > 0 for t in known), mean, trend] += 1
    got = climate.weather_over_stays(bookings(spark, rows), climate.readings_by_date(topic(spark, messages)))
    columns = ["srch_ci", "srch_co", "days_read", "warm_days", "avg_tmp", "trend"]
    assert Counter(tuple(r) for r in got.select(*columns).collect()) == expected


def test_estimates_equal_searching_all_hotels(spark):
    chosen = random.Random(5)
    places = {h: "".join(chosen.choices("uv", k=chosen.choice([1, 3, 5, 5, 6]))) for h in range(1, 25)}
    lines = [(0, h, f"id\n{h},n,c,t,a,1,2,{place}\n") for h, place in places.items()]
    days = ["2016-01-01", "2016-1-1", "2016-01-02"]
    degrees = {(h, d): chosen.choice([1.5, -2.0, 4.25, math.nan]) for h in range(1, 31) for d in days if chosen.random() < 0.5}
    messages = [(0, i, f"{h},{d},{t}") for i, ((h, d), t) in enumerate(degrees.items())]
    rows = [{"hotel_id": str(chosen.randint(1, 32)), "srch_ci": chosen.choice([*days, None])} for _ in range(150)]

    known = {k: t for k, t in degrees.items() if not math.isnan(t)}
    booked = Counter((int(r["hotel_id"]), r["srch_ci"]) for r in rows if r["srch_ci"])
    expected = set()
    for (hotel, day), n in booked.items():
        if (hotel, day) in known:
            continue
        answer = (None, 0, None)
        for chars in (2, 3, 4, 5):
            mine = places.get(hotel, "")[:chars]
            near = [t for (h, d), t in known.items() if d == day and len(mine) == chars and places.get(h, "")[:chars] == mine]
            if near:
                answer = (chars, len(near), round(sum(near) / len(near), 9))
        expected.add((hotel, day, n, *answer))
    got = climate.estimated_checkin_weather(
        stays.typed_bookings(bookings(spark, rows)),
        latest.latest_weather(topic(spark, messages)),
        latest.latest_hotels(topic(spark, lines), columns=["geoHash"]),
    ).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(r["shared_chars"] == 5 for r in got) and any(r["shared_chars"] is None for r in got)
