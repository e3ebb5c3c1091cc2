import collections
import json

import brute
from windsock.plans import counting, steps


def test_status_split(spark, odd):
    got = collections.Counter(r["branch"] for r in steps.status_split(spark, odd).collect())
    raw = brute.rows(odd, "responses")
    assert got == collections.Counter("parse" if r["status"] == 200 else "reject" for r in raw)


def test_first_conditions(spark, odd):
    got = {r["response_id"]: r for r in steps.first_conditions(spark, odd).collect()}
    for r in brute.rows(odd, "responses"):
        if r["status"] != 200:
            continue
        o = brute.obj(r["body"]) or {}
        w = o.get("weather", brute.MISSING)
        row = got[r["response_id"]]
        assert row["conditions"] == (len(w) if isinstance(w, list) else None)
        first = w[0] if isinstance(w, list) and w and isinstance(w[0], dict) else {}
        assert row["weather_group"] == brute.strict(first.get("main", brute.MISSING), "string")
        assert row["weather_description"] == brute.strict(first.get("description", brute.MISSING), "string")


def test_renamed_members_keep_json_text(spark, odd):
    bodies = {row["response_id"]: brute.obj(row["body"]) for row in brute.rows(odd, "responses")}
    rows = steps.renamed_members(spark, odd).collect()
    assert len(rows) > 50
    for row in rows:
        for name, path, _, _ in brute.FIELDS:
            member = brute.locate(bodies[row["response_id"]] or {}, path)
            assert (json.loads(row[name]) if row[name] is not None else brute.MISSING) == member, (row["response_id"], name)


def test_only_whole_objects_count_as_parsed(spark, tmp_path):
    # Bodies made up for the test.
    bodies = ['{"a": 1, "b": {}}', '{"a": 1} x', '{"a": 1}{"b": 2}', "{'a': 1}", '{"a": 1', "[1]", "", None, "{}"]
    spark.createDataFrame([(at, "k", 200, body) for at, body in enumerate(bodies)],
                          "response_id long, request_key string, status int, body string").write.parquet(str(tmp_path / "responses.parquet"))
    found = {row["response_id"]: row["member_names"] for row in steps.parsed_answers(spark, str(tmp_path)).collect() if row["is_object"]}
    assert found == {0: "a,b", 8: ""}


def test_published_messages_are_those_of_the_ingest_and_the_count(spark, odd):
    for written, rendered in ((steps.write_observations, steps.ingest_messages), (steps.write_counts, counting.encode_count_messages)):
        topic = written(spark, odd)
        assert topic.select("offset").distinct().count() == topic.count() > 0
        columns = ["value", "header_key", "header_value"]
        assert sorted(map(str, topic.select(*columns).collect())) == sorted(map(str, rendered(spark, odd).select(*columns).collect()))


def test_message_windows_and_assignment(spark, odd):
    raw = brute.rows(odd, "weather_messages")
    windows = steps.message_windows(spark, odd).collect()
    assert len(windows) == len(raw)
    assert all(w["window_start"] <= w["timestamp"] < w["window_end"] for w in windows)
    assert steps.assigned_messages(spark, odd).count() == sum(1 for r in raw if r["partition"] in (0, 3))
    counted = brute.rows(odd, "count_messages")
    assert steps.subscribed_messages(spark, odd).count() == len(raw) + len(counted)


def test_ingest_messages_carry_request_name(spark, odd):
    rows = steps.ingest_messages(spark, odd).collect()
    assert rows and all(r["key"] == r["header_value"] and r["header_key"] == "city_name" for r in rows)
    assert all(json.loads(r["value"]).keys() == set(brute.NAMES) for r in rows)
