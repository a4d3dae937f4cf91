"""JSON handling for raw app logs, all in built-in expressions.

A body is accepted when it parses as exactly one JSON object. Spark's JSON
parsers stop after the first value and ignore what follows, so the body is
parsed inside brackets, where a second value shows, and inside braces as the
value of a field. A body that closes one of the two itself and goes on, such
as ``{"a":1}] more``, leaves the other open and so is no JSON. Of several values,
or none, one of the two makes no sense, so a body that parses in both ways is
exactly one value.

Filters on what is read from a body parse it again for each use of the parsed
value in them, so the expressions here use their input as few times as possible.

The reject reason, the topic, the stamped text and the decoded fields all read
the value parsed inside brackets.

Parsing turns numbers into machine numbers, which changes long integers,
trailing zeros and exponents. Bodies with such numbers are parsed with every
number as a marked string, and the marks are taken off again in what is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons, in the order they are tested.
REASON_NULL = "null_body"
REASON_EMPTY = "empty"
REASON_NOT_OBJECT = "not_object"
REASON_NOT_JSON = "not_json"

OBJECT_TYPE = "map<string,variant>"

# Trimmed from both ends of a body.
WHITE_SPACE = " \t\n\x0b\f\r"

# A number that may not survive parsing: a fraction, an exponent, 19 digits or more, or minus zero.
FRAGILE_NUMBER, MINUS_ZERO = r"[0-9](?:[.eE]|[0-9]{18})", "-0"
# A string without quotes or backslashes inside, or a JSON number in the place of a value.
STRING_OR_NUMBER = (
    r'("[^"]*+")|(?<![^\s,:\[])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}]|\s*+\z)'
)
# Control characters that no valid body holds unescaped. A number's text is marked with the first
# one; strings that hold the first one in escaped form get the second one after it.
MARK, NO_MARK = "\x01", "\x02"
MARKED_NUMBER = r'(?:^\x01|"\\u0001)(-?[0-9][0-9.eE+-]*+)(?:"|\z)'
ESCAPED_MARK, ESCAPED_NO_MARK = r"\u0001", r"\u0001\u0002"


def trimmed(body: Column) -> Column:
    """The body without white space around it."""
    # Most bodies have none, which two characters tell much sooner than trimming does.
    return F.when(body.startswith("{") & body.endswith("}"), body).otherwise(F.btrim(body, F.lit(WHITE_SPACE)))


def with_numbers_as_text(body: Column) -> Column:
    """The body with its numbers as marked strings, if one of them would not survive parsing."""
    # Other escapes for quotes and backslashes, so that a string ends at the next quote.
    text = F.replace(F.replace(body, F.lit("\\\\"), F.lit(r"\u005c")), F.lit('\\"'), F.lit(r"\u0022"))
    text = F.replace(text, F.lit(ESCAPED_MARK), F.lit(ESCAPED_NO_MARK))
    text = F.replace(F.regexp_replace(text, STRING_OR_NUMBER, f"$1{MARK}$2{NO_MARK}"), F.lit(MARK + NO_MARK), F.lit(""))
    text = F.replace(F.replace(text, F.lit(MARK), F.lit('"' + ESCAPED_MARK)), F.lit(NO_MARK), F.lit('"'))
    fragile = body.rlike(FRAGILE_NUMBER) | body.contains(MINUS_ZERO)
    return F.when(fragile & ~body.rlike(f"[{MARK}{NO_MARK}]"), text).otherwise(body)


def with_numbers(text: Column) -> Column:
    """Text read from a body, with numbers as they were sent.

    ``text`` is one field's text, or JSON text of a whole object. It is used
    once, as generated code grows with each repetition.
    """
    numbers = F.regexp_replace(text, MARKED_NUMBER, "$1")
    json_unmarked = F.replace(numbers, F.lit(ESCAPED_NO_MARK), F.lit(ESCAPED_MARK))
    return F.replace(json_unmarked, F.lit(MARK + NO_MARK), F.lit(MARK))


def parse_wrapped(body: Column) -> Column:
    """VARIANT array holding the one value of a body prepared by :func:`with_numbers_as_text`; null when not JSON."""
    # The second way only needs its end checked, which takes no VARIANT.
    inside = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.when(closed, inside)


def object_fields(wrapped: Column) -> Column:
    """The body's object as MAP<STRING, VARIANT>; null unless exactly one object."""
    return F.try_variant_get(wrapped, "$[0]", OBJECT_TYPE)


def reject_reason(body: Column, wrapped: Column, fields: Column) -> Column:
    """Null for an accepted body, else why it is rejected."""
    return (
        F.when(body.isNull(), F.lit(REASON_NULL))
        .when(F.btrim(body, F.lit(WHITE_SPACE)) == "", F.lit(REASON_EMPTY))
        .when(wrapped.isNull(), F.lit(REASON_NOT_JSON))
        .when(fields.isNull(), F.lit(REASON_NOT_OBJECT))
    )


def stamp(fields: Column, ts_ms: Column) -> Column:
    """The object with field ``ts`` set to ``ts_ms``, as JSON text.

    Every other field keeps its value, nested or not; a client ``ts`` of any
    type is dropped. Numbers stay marked until :func:`with_numbers`.
    """
    kept = F.map_filter(fields, lambda k, v: k != F.lit("ts"))
    stamped = F.map_concat(kept, F.create_map(F.lit("ts"), F.parse_json(ts_ms.cast("string"))))
    return F.to_json(stamped)


def field_text(fields: Column, name: str) -> Column:
    """One field as text: strings as they are, numbers marked, nested values
    as JSON text; missing fields and JSON null give null."""
    return F.try_variant_get(F.try_element_at(fields, F.lit(name)), "$", "string")


def topic_of(fields: Column) -> Column:
    """'startup' when field ``type`` is exactly the JSON string "startup", else 'event'."""
    # No number, truth value, list or object has this text.
    return F.when(field_text(fields, "type") == "startup", F.lit("startup")).otherwise(F.lit("event"))
