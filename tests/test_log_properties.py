"""Property test: stamping and rejecting raw log bodies agree with a strict JSON parser.

The bodies are generated: nested objects with text (including non-ASCII and
escapes), numbers in every notation, booleans and nulls, plus arrays, scalars, truncations and
junk. They are made up for the test.
"""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.operators import logs as lg

# Numbers as they are written, kept as text until the body is put together.
DIGITS = st.text("0123456789", min_size=1, max_size=45)
NUMBERS = st.builds(
    lambda sign, whole, part, power: f"@{sign}{whole.lstrip('0') or '0'}{part}{power}@",
    st.sampled_from(["", "-"]),
    DIGITS,
    st.just("") | DIGITS.map(lambda d: "." + d),
    st.just("") | st.sampled_from(["e1", "E+3", "e-7", "e400"]),
)
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
SCALARS = st.none() | st.booleans() | st.integers(-10**12, 10**12) | NUMBERS | TEXT
VALUES = st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(TEXT, inner, max_size=3),
                      max_leaves=8)
OBJECTS = st.dictionaries(TEXT, VALUES, max_size=5)


def _dumps(value, **how):
    return re.sub(r'"@(-?[0-9][0-9.eE+-]*)@"', r"\1", json.dumps(value, **how))


def _loads(text):
    """Parsed JSON in which every number is the text that was written."""
    return json.loads(text, parse_int=lambda s: ("number", s), parse_float=lambda s: ("number", s))


def _body(draw_obj, kind, cut):
    text = _dumps(draw_obj, ensure_ascii=kind % 2 == 0)
    if kind == 2:
        return "  " + text + "\n"
    if kind == 3 and len(text) > 2:
        return text[: max(1, cut % (len(text) - 1))]
    if kind == 4:
        return _dumps([draw_obj])
    if kind == 5:
        return text + " " + text
    if kind > 5:
        return text + ["]", "}", "] more", "],[", "},{", " more"][cut % 6]
    return text


def _expected(body):
    if body is None:
        return "null_body", None
    if not body.strip():
        return "empty", None
    try:
        value = _loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    return None, value


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(OBJECTS, st.integers(0, 7), st.integers(0, 1000)), min_size=1, max_size=12))
def test_stamp_and_reject_agree_with_strict_parser(spark, cases):
    bodies = [_body(obj, kind, cut) for obj, kind, cut in cases]
    rows = [(i, b) for i, b in enumerate(bodies)]
    lines = spark.createDataFrame(rows, "line_id long, body string").withColumn(
        "recv_ts", F.timestamp_millis(F.lit(1_772_323_200_123))
    ).withColumn("client_ip", F.lit("10.0.0.1"))
    stamped = {r["line_id"]: _loads(r["value"]) for r in lg.stamped(lines).collect()}
    rejected = {r["line_id"]: r["reason"] for r in lg.rejects(lines).collect()}
    for i, body in enumerate(bodies):
        reason, value = _expected(body)
        if reason is None:
            value.pop("ts", None)
            value["ts"] = ("number", "1772323200123")
            assert stamped[i] == value, body
        else:
            assert rejected[i] == reason, body
