import collections
import json

import brute
from windsock.plans import ingest


def leaves(o, prefix=""):
    for k, v in o.items():
        name = prefix + k
        if prefix == "" and k == "weather" and isinstance(v, list):
            if v and isinstance(v[0], dict):
                yield from leaves(v[0], "weather_")
        elif isinstance(v, dict):
            yield from leaves(v, name + "_")
        else:
            yield name, brute.kind(v), v


def test_flatten_matches_brute_force(spark, odd):
    want = collections.Counter()
    values = {}
    for r in brute.rows(odd, "responses"):
        if r["status"] != 200:
            continue
        o = brute.obj(r["body"])
        if o is None:
            continue
        for field, kind, v in leaves(o):
            want[(r["response_id"], field, kind)] += 1
            values[(r["response_id"], field)] = v
    got_rows = ingest.flatten_responses(spark, odd).collect()
    got = collections.Counter((r["response_id"], r["field"], r["json_type"]) for r in got_rows)
    assert got == want
    for r in got_rows:
        v = values[(r["response_id"], r["field"])]
        kind = r["json_type"]
        if kind == "number":
            assert float(r["text"]) == float(v)
        elif kind == "string":
            assert r["text"] == v
        elif kind == "array":
            assert json.loads(r["text"]) == v
        else:
            assert r["text"] == json.dumps(v)


def test_field_census(spark, odd):
    carried = collections.defaultdict(set)
    answers = collections.defaultdict(set)
    for r in brute.rows(odd, "responses"):
        if r["status"] != 200 or brute.obj(r["body"]) is None:
            continue
        day = brute.naive(r["fetched_at"]).date()
        answers[day].add(r["response_id"])
        for field, kind, _ in leaves(brute.obj(r["body"])):
            carried[(day, field, kind)].add(r["response_id"])
    got = {(r["day"], r["field"], r["json_type"]): (r["responses"], r["answers"])
           for r in ingest.response_field_census(spark, odd).collect()}
    assert got == {k: (len(v), len(answers[k[0]])) for k, v in carried.items()}


def test_objects_below_the_inline_depth_are_still_descended(spark):
    import datetime

    # An answer made up for the test, nested deeper than one projection descends.
    deep = {"a": {"b": {"c": {"d": {"e": {"f": {"g": 1, "h": [1, {"i": 2}]}}}}}}, "weather": [{"main": {"x": True}}],
            "empty": {}, "n": None}
    rows = [(1, "k", datetime.datetime(2026, 3, 1), 200, json.dumps(deep))]
    responses = spark.createDataFrame(rows, "response_id long, request_key string, fetched_at timestamp, "
                                            "status int, body string")
    from windsock.operators.flatten import flatten_answers
    got = {(r["field"], r["json_type"], r["text"]) for r in flatten_answers(responses).collect()}
    assert got == {("a_b_c_d_e_f_g", "number", "1"), ("a_b_c_d_e_f_h", "array", '[1,{"i":2}]'),
                   ("weather_main_x", "boolean", "true"), ("n", "null", "null")}
