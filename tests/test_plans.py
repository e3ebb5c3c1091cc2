"""Plan shape: Python stays out of the hot path, scans read only what they
need, and filters reach the Parquet scan."""

import re

import pytest
from windsock.plans import counting, ingest, messages, points, sketches, steps

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")

JVM_ONLY = [
    counting.count_city_minutes, counting.count_city_hours, counting.count_key_minutes,
    counting.count_assigned_partitions, counting.count_by_measurement_time, counting.encode_count_messages,
    counting.polling_gaps, messages.decode_observations, messages.invalid_messages,
    messages.latest_observation_per_city, messages.repeated_polls, messages.delivery_report,
    messages.header_audit, messages.late_messages, messages.partition_skew, messages.headers_to_tags,
    messages.numeric_fields, messages.drop_oversize, messages.dedupe_replayed_messages,
    messages.topic_retention, messages.count_topic_retention, ingest.ingest_responses, ingest.ingest_rejects,
    ingest.reject_summary, ingest.fetch_outcomes, ingest.flatten_responses, ingest.response_field_census,
    ingest.build_requests, ingest.route_by_key, points.store_raw_points, points.store_count_points,
    points.compact_points, points.expire_points, points.export_line_protocol, points.series_cardinality,
    points.latest_window_counts, points.reconcile_counts, points.backfill_count_points, points.feed_lag,
    sketches.approx_distinct_cities_per_hour, sketches.approx_hot_keys, sketches.approx_value_size_quantiles,
    steps.status_split, steps.parsed_answers, steps.first_conditions, steps.renamed_members,
    steps.answer_verdicts, steps.ingest_messages, steps.message_text, steps.message_windows,
    steps.assigned_messages, steps.subscribed_messages,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, small, job):
    plan = physical(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def read_schemas(plan):
    return re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", plan)


def test_flagship_reads_two_columns(spark, small):
    schemas = read_schemas(physical(counting.count_city_minutes(spark, small)))
    assert schemas == ["value:binary,timestamp:timestamp"]


def test_partition_list_reaches_the_scan(spark, small):
    plan = physical(counting.count_assigned_partitions(spark, small))
    assert "In(partition, [0,3])" in plan and "EqualTo(topic,weather)" in plan


def test_key_counts_read_only_keys(spark, small):
    plan = physical(sketches.approx_hot_keys(spark, small))
    assert set(read_schemas(plan)) == {"key:binary"}


def test_json_parse_is_not_copied_into_a_filter(spark, small):
    plan = physical(ingest.ingest_responses(spark, small))
    filters = [line for line in plan.splitlines() if re.search(r"\bFilter\b", line)]
    assert filters == [] or not any("from_json" in line for line in filters)
    from windsock.operators.ingest import validate_answers

    pushed = validate_answers(spark.read.parquet(f"{small}/responses.parquet"))
    naive = physical(pushed.where(pushed["reason"].isNull()))
    assert any("from_json" in line for line in naive.splitlines() if re.search(r"\bFilter\b", line))
