"""The jobs against DuckDB SQL that states their results over the same tables."""

import collections
import datetime as dt

import duckdb
import pytest

from windsock.plans import counting, history, ingest, messages, observation_sql, points, steps

TABLES = ("weather_messages", "count_messages", "responses", "locations", "points")

CASES = {
    "count_city_minutes": (counting.count_city_minutes, counting.CITY_MINUTE_COUNTS_SQL),
    "count_city_hours": (counting.count_city_hours, counting.CITY_HOUR_COUNTS_SQL),
    "count_assigned_partitions": (counting.count_assigned_partitions, counting.ASSIGNED_PARTITION_COUNTS_SQL),
    "count_key_minutes": (counting.count_key_minutes, counting.KEY_MINUTE_COUNTS_SQL),
    "encode_count_messages": (counting.encode_count_messages, counting.COUNT_MESSAGES_SQL),
    "decode_observations": (messages.decode_observations, messages.DECODED_OBSERVATIONS_SQL),
    "invalid_messages": (messages.invalid_messages, observation_sql.INVALID_MESSAGES_SQL),
    "ingest_rejects": (ingest.ingest_rejects, observation_sql.INGEST_REJECTS_SQL),
    "ingest_responses": (ingest.ingest_responses, observation_sql.INGEST_RESPONSES_SQL),
    "route_by_key": (ingest.route_by_key, observation_sql.ROUTE_BY_KEY_SQL),
    "count_by_measurement_time": (counting.count_by_measurement_time, counting.MEASUREMENT_WINDOW_COUNTS_SQL),
    "polling_gaps": (counting.polling_gaps, counting.POLLING_GAPS_SQL),
    "latest_observation_per_city": (messages.latest_observation_per_city, messages.LATEST_OBSERVATION_SQL),
    "repeated_polls": (messages.repeated_polls, messages.REPEATED_POLLS_SQL),
    "key_city_mismatch": (messages.key_city_mismatch, messages.KEY_CITY_MISMATCH_SQL),
    "header_audit": (messages.header_audit, messages.HEADER_AUDIT_SQL),
    "reconcile_counts": (points.reconcile_counts, points.RECONCILE_COUNTS_SQL),
    "backfill_count_points": (points.backfill_count_points, points.BACKFILL_POINTS_SQL),
    "compact_points": (points.compact_points, points.COMPACT_POINTS_SQL),
    "store_count_points": (points.store_count_points, points.STORE_COUNT_POINTS_SQL),
    "reject_summary": (ingest.reject_summary, observation_sql.REJECT_SUMMARY_SQL),
    "status_split": (steps.status_split, steps.STATUS_SPLIT_SQL),
    "first_conditions": (steps.first_conditions, steps.FIRST_CONDITIONS_SQL),
    "parsed_answers": (steps.parsed_answers, steps.PARSED_ANSWERS_SQL),
    "message_text": (steps.message_text, steps.MESSAGE_TEXT_SQL),
    "message_windows": (steps.message_windows, steps.MESSAGE_WINDOWS_SQL),
    "assigned_messages": (steps.assigned_messages, steps.ASSIGNED_MESSAGES_SQL),
    "subscribed_messages": (steps.subscribed_messages, steps.SUBSCRIBED_MESSAGES_SQL),
    "answer_verdicts": (steps.answer_verdicts, observation_sql.ANSWER_VERDICTS_SQL),
    "numeric_fields": (messages.numeric_fields, messages.NUMERIC_FIELDS_SQL),
    "delivery_report": (messages.delivery_report, messages.DELIVERY_REPORT_SQL),
    "headers_to_tags": (messages.headers_to_tags, messages.HEADER_TAGS_SQL),
    "drop_oversize": (messages.drop_oversize, messages.OVERSIZE_SQL),
    "topic_retention": (messages.topic_retention, messages.RAW_RETENTION_SQL),
    "count_topic_retention": (messages.count_topic_retention, messages.COUNT_RETENTION_SQL),
    "dedupe_replayed_messages": (messages.dedupe_replayed_messages, messages.REPLAY_FREE_SQL),
    "partition_skew": (messages.partition_skew, messages.PARTITION_SKEW_SQL),
    "late_messages": (messages.late_messages, messages.LATE_MESSAGES_SQL),
    "fetch_outcomes": (ingest.fetch_outcomes, ingest.FETCH_OUTCOMES_SQL),
    "build_requests": (ingest.build_requests, ingest.REQUESTS_SQL),
    "series_cardinality": (points.series_cardinality, points.SERIES_CARDINALITY_SQL),
    "expire_points": (points.expire_points, points.EXPIRED_POINTS_SQL),
    "downsample_points": (points.downsample_points, points.HOURLY_POINTS_SQL),
    "measurement_history": (history.measurement_history, history.HISTORY_SQL),
    "daily_city_weather": (history.daily_city_weather, history.DAILY_WEATHER_SQL),
    "compare_neighbours": (history.compare_neighbours, history.NEIGHBOURS_SQL),
    "latest_window_counts": (points.latest_window_counts, points.LATEST_WINDOW_COUNTS_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["odd", "small", "medium"])
def test_job_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, sql = CASES[name]
    cols, want = duck_rows(folder, sql)
    df = job(spark, folder)
    assert df.columns == cols
    got = collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    assert got == want
