"""Results must not depend on the session time zone: days, hours, windows and
retention moments are all UTC."""

import pytest

from windsock.plans import counting, ingest, messages, points

JOBS = [counting.count_city_minutes, counting.count_city_hours, ingest.fetch_outcomes,
        ingest.response_field_census, messages.topic_retention, points.feed_lag,
        points.latest_window_counts, counting.encode_count_messages, points.expire_points]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, small, job):
    utc = sorted(map(str, job(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(map(str, job(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
