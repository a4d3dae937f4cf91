"""Order record fields: name/value lists, amounts, create times and phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.timefmt import valid_date_text

# A plain decimal amount: optional minus, digits, optional point and up to two digits.
PLAIN_AMOUNT = r"^-?[0-9]+(\.[0-9]{0,2})?\z"

# The mask that replaces everything after a phone number's first three characters.
PHONE_MASK = "********"


def last_value(pairs: Column, name: str) -> Column:
    """Value of the last pair called ``name`` in a name/value list; null if absent."""
    matches = F.filter(pairs, lambda p: p["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def record_struct(pairs: Column, names: list[str]) -> Column:
    """Struct with one text field per name, from a name/value list (last pair wins)."""
    return F.struct(*[last_value(pairs, n).alias(n) for n in names])


def distinct_pairs(pairs: Column) -> Column:
    """The named pairs of a list, keeping only the last pair of each name."""
    def is_last(p, i):
        later = F.filter(pairs, lambda q, j: (j > i) & (q["name"] == p["name"]))
        return p["name"].isNotNull() & (F.size(later) == 0)
    return F.filter(pairs, is_last)


def record_json(pairs: Column) -> Column:
    """JSON object text of a name/value list: one string field per name, JSON null for null values."""
    return F.to_json(F.map_from_entries(distinct_pairs(pairs)))


def amount(text: Column) -> Column:
    """DECIMAL(18,2) of a plain decimal amount text, else null."""
    return F.when(text.rlike(PLAIN_AMOUNT), text.try_cast("decimal(18,2)"))


def bad_amount(text: Column) -> Column:
    """True when an amount text is present but not a plain decimal."""
    return text.isNotNull() & ~text.rlike(PLAIN_AMOUNT)


def create_date(create_time: Column) -> Column:
    """Text before the first space when it is a valid 'yyyy-MM-dd' date and the hour is valid too."""
    date_part = F.substring_index(create_time, " ", 1)
    ok = create_time.contains(" ") & valid_date_text(date_part).isNotNull() & create_hour_raw(create_time).isNotNull()
    return F.when(ok, date_part)


def create_hour_raw(create_time: Column) -> Column:
    """The two characters after the first space when they are '00'..'23' followed by ':'."""
    after = F.substring(create_time, F.instr(create_time, " ") + 1, 3)
    return F.when(
        (F.instr(create_time, " ") > 0) & after.rlike(r"^([01][0-9]|2[0-3]):\z"),
        F.substring(after, 1, 2),
    )


def create_hour(create_time: Column) -> Column:
    """Create hour, null whenever create_date is null."""
    return F.when(create_date(create_time).isNotNull(), create_hour_raw(create_time))


def mask_phone(tel: Column) -> Column:
    """First three characters of the phone text followed by exactly eight '*'; null stays null."""
    return F.when(tel.isNotNull(), F.concat(F.substring(tel, 1, 3), F.lit(PHONE_MASK)))
