"""Scalar building blocks on hand-built rows, including odd ones."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from storepulse.functions import jsonlog
from storepulse.functions import orderfields as of
from storepulse.functions.timefmt import log_date, log_hour
from storepulse.operators import logs as lg
from storepulse.operators.common import one_per_message


def test_log_date_hour_is_zone_explicit(spark):
    df = spark.createDataFrame([(1772323200000,), (1772323199999,)], "ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = df.select(log_date("ts"), log_hour("ts"), log_date("ts", "Asia/Shanghai"), log_hour("ts", "Asia/Shanghai")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(rows[0]) == ("2026-03-01", "00", "2026-03-01", "08")
    assert tuple(rows[1]) == ("2026-02-28", "23", "2026-03-01", "07")


def test_mask_phone_keeps_three_characters(spark):
    # Phone numbers made up for the test.
    df = spark.createDataFrame([("13912345678",), ("12",), ("+86 1333",), (None,)], "tel string")
    got = [r[0] for r in df.select(of.mask_phone(F.col("tel"))).collect()]
    assert got == ["139********", "12********", "+86********", None]


def test_create_date_and_hour(spark):
    times = ["2024-01-02 09:05:00", "2024-01-02", "2026-03-05T10:11:12", "2026-02-30 10:00:00", "2026-03-05 24:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "ct string")
    got = [tuple(r) for r in df.select(of.create_date(F.col("ct")), of.create_hour(F.col("ct"))).collect()]
    assert got == [("2024-01-02", "09"), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_amount_is_plain_decimal_only(spark):
    texts = ["12.50", "", "NaN", "1,234.50", "-3", "1.234", None, " 5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(of.amount(F.col("t")), of.bad_amount(F.col("t"))).collect()]
    assert got == [
        (Decimal("12.50"), False), (None, True), (None, True), (None, True),
        (Decimal("-3.00"), False), (None, True), (None, False), (None, True),
    ]


def test_record_json_last_name_wins(spark):
    pairs = [[("id", "1"), ("x", None), ("id", "2")]]
    df = spark.createDataFrame([(p,) for p in pairs], "after array<struct<name:string,value:string>>")
    text = df.select(of.record_json(F.col("after"))).first()[0]
    assert json.loads(text) == {"id": "2", "x": None}


def _lines(spark, bodies):
    rows = [(i, "2026-03-01 00:00:01", "10.0.0.1", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "line_id long, recv_ts string, client_ip string, body string").withColumn(
        "recv_ts", F.to_timestamp("recv_ts")
    )


def test_reject_reasons(spark):
    bodies = [None, "   ", "[1,2]", '"text"', "null", '{"a":', '{"a":1} {"b":2}', "not json 7", '{"type":"startup"}']
    got = dict((r[0], r[1]) for r in lg.rejects(_lines(spark, bodies)).select("line_id", "reason").collect())
    assert got == {0: "null_body", 1: "empty", 2: "not_object", 3: "not_object", 4: "not_object",
                   5: "not_json", 6: "not_json", 7: "not_json"}


def test_stamp_replaces_ts_and_keeps_the_rest(spark):
    body = '{"type":"event","ts":"client","n":{"x":[1,2]},"s":"Ü  x","k":3}'
    row = lg.stamped(_lines(spark, [body])).first()
    value = json.loads(row["value"])
    assert value == {"type": "event", "n": {"x": [1, 2]}, "s": "Ü  x", "k": 3, "ts": row["ts"]}


def test_route_only_exact_startup_string(spark):
    bodies = ['{"type":"startup"}', '{"type":"Startup"}', '{"mid":"m"}', '{"type":null}', '{"type":5}', '{"type":"event"}']
    got = [r[1] for r in sorted(lg.routed(_lines(spark, bodies)).collect())]
    assert got == ["startup", "event", "event", "event", "event", "event"]


def test_decode_numbers_and_nested_as_text(spark):
    body = '{"type":"event","mid":"mid_1","pgid":3,"itemid":17,"evid":"coupon","ext":{"a":1},"uid":{"n":1}}'
    row = lg.event_records(_lines(spark, [body])).first()
    assert (row["pgid"], row["itemid"], row["log_type"], row["npgid"]) == ("3", "17", "event", None)
    assert json.loads(row["uid"]) == {"n": 1}


def test_parse_is_one_pass_over_variant(spark):
    fields = jsonlog.object_fields(jsonlog.parse_wrapped(F.lit('{"a":1}')))
    assert spark.range(1).select(F.map_keys(fields)).first()[0] == ["a"]


def test_filters_parse_a_body_as_few_times_as_they_can(spark):
    """A body is parsed once for each test of a filter and once more for the columns that are returned."""
    lines = _lines(spark, ["{}"])
    for rows, tests in ((lg.rejects(lines), 1), (lg.stamped(lines), 1), (lg.raw_startups(lines), 2)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(".parseJson(") <= tests + 2, tests  # the stamp's own number is parsed, too


def test_startups_are_found_however_their_type_is_written(spark):
    # Made-up bodies: an escaped type, a repeated one, and others that only mention the word.
    bodies = [
        r'{"type":"\u0073tartup","mid":"a"}', r'{"t\u0079pe":"startup","mid":"b"}', '{"type":"event","type":"startup","mid":"c"}',
        '{"type":"startup","type":"event","mid":"d"}', '{"type":["startup"],"mid":"e"}', '{"type":{"startup":1},"mid":"f"}',
        '{"type":"event","mid":"startup"}', '{"type":"startup","mid":"g"}]', '[{"type":"startup","mid":"h"}]',
        '{"type":"startup","mid":"i"},{"type":"startup","mid":"j"}', '{"type":"startup","mid":null}', '{"type":"startup"}',
        '{"type":"startup","mid":7.50}', '"startup"', "", None,
    ]
    got = [r["mid"] for r in lg.raw_startups(_lines(spark, bodies)).orderBy("line_id").collect()]
    assert got == ["a", "b", "c", "7.50"]


def test_numbers_keep_their_text(spark):
    body = (
        '{"type":"startup","mid":12345678901234567890123,"uid":1.10,"os":12345678.25e1,"ch":{"a":1e400,"b":[-0, 2.50]},'
        '"vs":"1.10 \\"x\\" \\\\ \\u00017.0","area":-0,"appid":7}'
    )
    row = lg.startup_records(_lines(spark, [body])).first()
    assert (row["mid"], row["uid"], row["os"], row["area"], row["appid"]) == (
        "12345678901234567890123", "1.10", "12345678.25e1", "-0", "7",
    )
    assert row["ch"] == '{"a":1e400,"b":[-0,2.50]}'
    assert row["vs"] == '1.10 "x" \\ \x017.0'


def test_bad_numbers_stay_rejected_and_white_space_is_trimmed(spark):
    bad = ['{"a":01.5}', '{"a":1.}', '{"a":.5}', '{1.5 :2}', '{1.5}', '{"a" 1.5}', '{"a":1.5 2.5}', '{"a":+1.5}', '{"a":1.5,}', '{"a":--1.5}']
    good = ['\x0c {"a":1.5}\t\x0b', '{"a":1.5}', '\x0b{"a":-0}', '{"a":1234567890123456789}\x0c']
    reasons = {r["body"]: r["reason"] for r in lg.rejects(_lines(spark, bad + good + ["\x0c"])).collect()}
    assert reasons == dict.fromkeys(bad, "not_json") | {"\x0c": "empty"}


def test_dates_hold_in_every_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")  # had no 2011-12-30
    try:
        df = spark.createDataFrame([("2011-12-30 10:00:00",)], "ct string")
        assert df.select(of.create_date(F.col("ct"))).first()[0] == "2011-12-30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_messages_are_dealt_out_by_id_before_copies_are_dropped(spark):
    log = spark.range(300_000).selectExpr("id % 200000 msg_id", "string(id % 200000) mid")
    once = one_per_message(log)
    assert once.count() == 200_000
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning(msg_id"):]
