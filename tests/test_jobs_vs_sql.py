"""Every job with a DuckDB statement of its result, compared on small and on dirty tables."""

from __future__ import annotations

import pytest
from compare import diff, duck_rows, duckdb_on, spark_rows

from staylens.plans import dimensions, monitoring, occupancy, parsing, report
from staylens.plans.duckdb_sql import QUERY_SQL

JOBS = {
    "decode_payload": parsing.decode_payload,
    "extract_record_line": parsing.extract_record_line,
    "split_fields": parsing.split_fields,
    "parse_hotels": parsing.parse_hotels,
    "repair_hotels": parsing.repair_hotels,
    "parse_weather": parsing.parse_weather,
    "cast_bookings": parsing.cast_bookings,
    "stay_length": parsing.stay_length,
    "classify_stays": parsing.classify_stays,
    "scan_topic": parsing.scan_topic,
    "latest_hotels": dimensions.latest_hotels,
    "latest_weather": dimensions.latest_weather,
    "filter_warm_checkins": dimensions.filter_warm_checkins,
    "hotel_weather_join": dimensions.hotel_weather_join,
    "join_checkin_weather": report.join_checkin_weather,
    "mark_stays": report.mark_stays,
    "join_hotel_name": report.join_hotel_name,
    "distinct_hotels": report.distinct_hotels,
    "count_stays": report.count_stays,
    "count_stay_types": report.count_stay_types,
    "most_popular_stay": report.most_popular_stay,
    "top_hotels_by_stays": report.top_hotels_by_stays,
    "country_stay_report": report.country_stay_report,
    "monthly_stay_report": report.monthly_stay_report,
    "stay_class_totals": report.stay_class_totals,
    "load_stats": monitoring.load_stats,
    "duplicate_booking_ids": monitoring.duplicate_booking_ids,
    "booking_date_quality": monitoring.booking_date_quality,
    "unknown_hotel_bookings": monitoring.unknown_hotel_bookings,
    "weather_match_audit": monitoring.weather_match_audit,
    "weather_coverage": monitoring.weather_coverage,
    "weather_late_readings": monitoring.weather_late_readings,
    "weather_reading_conflicts": monitoring.weather_reading_conflicts,
    "hotel_partition_conflicts": monitoring.hotel_partition_conflicts,
    "hotel_version_history": monitoring.hotel_version_history,
    "hotel_attribute_changes": monitoring.hotel_attribute_changes,
    "merge_split_stays": occupancy.merge_split_stays,
    "hotel_occupancy_daily": occupancy.hotel_occupancy_daily,
    "stay_weather_trend": occupancy.stay_weather_trend,
    "fill_missing_weather": occupancy.fill_missing_weather,
}


def test_every_statement_has_a_job():
    assert set(QUERY_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    got = JOBS[name](spark, folder)
    a = spark_rows(got)
    b = duck_rows(duckdb_on(folder), QUERY_SQL[name], got.columns)
    assert a == b, diff(a, b)


def test_quarantine_accounts_for_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    q = monitoring.rejected_records(spark, folder)
    by_source = {r["source"]: r["count"] for r in q.groupBy("source").count().collect()}
    parsed = {
        "hotel_topic": parsing.parse_hotels(spark, folder),
        "weather_topic": parsing.parse_weather(spark, folder),
        "bookings": parsing.cast_bookings(spark, folder),
    }
    for source, df in parsed.items():
        rejected = df.where("rejected").count()
        assert by_source.get(source, 0) == rejected
        assert df.where("not rejected").count() + rejected == df.count()
    assert q.where("reason is null").count() == 0


def test_rejection_summary_adds_up_per_source(spark, data_root):
    from staylens.plans.duckdb_sql import REJECTED_ROWS_PER_SOURCE_SQL

    folder = f"{data_root}/odd"
    got = monitoring.rejection_summary(spark, folder)
    per_source = got.groupBy("source").sum("rows").collect()
    a = {r[0]: r[1] for r in per_source}
    b = {r[0]: r[1] for r in duckdb_on(folder).sql(REJECTED_ROWS_PER_SOURCE_SQL).fetchall() if r[1]}
    assert a == b
    assert got.where("reason is null").count() == 0
