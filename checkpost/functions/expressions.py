"""Column expressions for parsing, banding and rating stops.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a raw log uses for "no value": the empty string and these tokens,
# compared exactly (the defaults of common CSV readers).
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# A time of day written H:MM or H:MM:SS with H 0-23 (one or two digits).
# Anything else, such as 24:00, 25:30, 12.45 or a leading blank, has no hour.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"

# A calendar date written year-month-day with one- or two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A whole number, optionally written with a zero fraction (27, 27.0, -1).
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"

TRUE_TOKENS = ["true", "1", "1.0"]
FALSE_TOKENS = ["false", "0", "0.0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing(c: Column | str) -> Column:
    """True when the raw text is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """The raw text, or NULL when it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def parse_ymd_date(c: Column | str) -> Column:
    """A real calendar date written year-month-day, else NULL."""
    value = missing_to_null(c)
    return F.when(value.rlike(YMD_PATTERN), F.try_to_date(value, "yyyy-M-d"))


def is_whole_number(c: Column | str) -> Column:
    """True when the text, blanks stripped, is a whole number (range not checked)."""
    return strip_whitespace(_col(c)).rlike(WHOLE_NUMBER_PATTERN)


def parse_age(c: Column | str) -> Column:
    """A whole number of years, with optional zero fraction and padding, else NULL."""
    value = strip_whitespace(missing_to_null(c))
    whole = F.regexp_extract(value, r"^([+-]?[0-9]+)", 1)
    return F.when(value.rlike(WHOLE_NUMBER_PATTERN), whole.try_cast("int"))


def _flag_text(c: Column | str) -> Column:
    return F.lower(strip_whitespace(missing_to_null(c)))


def strict_flag(c: Column | str) -> Column:
    """true/1/1.0 -> true, false/0/0.0 -> false (trimmed, any case), else NULL."""
    value = _flag_text(c)
    return F.when(value.isin(TRUE_TOKENS), F.lit(True)).when(
        value.isin(FALSE_TOKENS), F.lit(False)
    )


def arrest_flag(c: Column | str) -> Column:
    """true/1/1.0 -> true; anything else, missing included, is false."""
    return F.coalesce(_flag_text(c).isin(TRUE_TOKENS), F.lit(False))


def hour_of_day(c: Column | str) -> Column:
    """The hour of an H:MM or H:MM:SS time of day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(CLOCK_PATTERN), F.regexp_extract(c, CLOCK_PATTERN, 1).cast("int"))


def twelve_hour_clock(c: Column | str) -> Column:
    """An H:MM[:SS] time as 'hh:mm AM' or 'hh:mm PM', else NULL."""
    c = _col(c)
    hour = F.regexp_extract(c, CLOCK_PATTERN, 1).cast("int")
    minute = F.regexp_extract(c, CLOCK_PATTERN, 2)
    text = F.concat(
        F.lpad((F.pmod(hour + 11, F.lit(12)) + 1).cast("string"), 2, "0"),
        F.lit(":"),
        minute,
        F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")),
    )
    return F.when(c.rlike(CLOCK_PATTERN), text)


def age_band_seven(age: Column | str) -> Column:
    """Seven age bands; a NULL age falls into the oldest band."""
    age = _col(age)
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .when(age.between(50, 59), "50-59")
        .when(age.between(60, 69), "60-69")
        .otherwise("70 and above")
    )


def age_band_five(age: Column | str) -> Column:
    """Five age bands; a NULL age falls into the oldest band."""
    age = _col(age)
    return (
        F.when(age < 20, "Below 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("50 and above")
    )


def time_period(hour: Column | str) -> Column:
    """Morning (0-17) or Night (18-24) of an hour of day; NULL stays NULL."""
    hour = _col(hour)
    return F.when(hour.between(0, 17), "Morning (0-17)").when(hour.between(18, 23), "Night (18-24)")


def duration_tenths(label: Column | str) -> Column:
    """Minutes of a duration label in tenths (0-15 -> 75, 16-30 -> 230, 30+ -> 350)."""
    label = F.lower(_col(label))
    return (
        F.when(label == "0-15 min", F.lit(75))
        .when(label == "16-30 min", F.lit(230))
        .when(label == "30+ min", F.lit(350))
    )


def _div(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def rate_percent(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole rounded half up to two places, computed exactly.

    Floating point rounds 23/160 = 14.375 % down to 14.37; integer division of
    (20000 x part + whole) by (2 x whole) gives the exact 14.38.
    """
    part, whole = _col(part), _col(whole)
    return F.when(whole > 0, _div(part * 20000 + whole, whole * 2) / 100)


def mean_tenths_rounded(total_tenths: Column | str, count: Column | str) -> Column:
    """Mean of values summed in tenths, rounded half up to two places; NULL if count is 0."""
    total_tenths, count = _col(total_tenths), _col(count)
    return F.when(count > 0, _div(total_tenths * 20 + count, count * 2) / 100)


def contains_ignoring_case(c: Column | str, word: str) -> Column:
    return F.lower(_col(c)).contains(word.lower())


def equals_ignoring_case(c: Column | str, value: str) -> Column:
    return F.lower(_col(c)) == value.lower()


def vehicle_key(c: Column | str) -> Column:
    """A plate with all white space removed, upper-cased; NULL when nothing is left."""
    key = F.upper(F.regexp_replace(_col(c), r"\s+", ""))
    return F.when(key != "", key)


def history_gender_key(c: Column | str) -> Column:
    """A ledger gender trimmed and upper-cased (' m' -> 'M')."""
    return F.upper(strip_whitespace(c))


def request_gender_key(c: Column | str) -> Column:
    """A form gender as M when it starts with m in any case, else F (NULL too)."""
    return F.when(F.lower(_col(c)).startswith("m"), F.lit("M")).otherwise(F.lit("F"))


def exactly_one(c: Column | str) -> Column:
    """1 when a form flag is exactly the text 1, else 0."""
    return F.when(_col(c) == "1", F.lit(1)).otherwise(F.lit(0))
