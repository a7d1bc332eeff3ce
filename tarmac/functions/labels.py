"""Code lookups and label expressions used to enrich flight rows.

Each label is a Spark SQL expression over a column name (``*_sql``
functions return the text, the others wrap it as a Column), evaluated in the
JVM inside the scan's generated code.  Lookups are literal maps; an
out-of-range key gives null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations for months 1..12.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Weekday abbreviations and full names for days 1..7, where 1 is Monday.
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
DAY_NAMES_FULL = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Meteorological seasons in calendar order with their months.
SEASONS = (
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
    ("Fall", (9, 10, 11)),
)

# Cancellation reason codes and their labels.
CANCELLATION_REASONS = (("A", "Carrier"), ("B", "Weather"), ("C", "NAS"), ("D", "Security"))
NOT_CANCELLED = "Not Cancelled"

# Arrival-delay classes: upper bound in minutes (inclusive) and label, in severity order.
DELAY_CLASSES = (
    (0.0, "On Time"),
    (15.0, "Minor 1-15m"),
    (60.0, "Moderate 16-60m"),
    (120.0, "Severe 61-120m"),
    (None, "Critical >120m"),
)

ROUTE_ARROW = " → "
AIRPORT_SEPARATOR = " · "

NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _s(value) -> str:
    """A literal for SQL text."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def _map_lookup_sql(pairs, key_sql: str) -> str:
    body = ", ".join(f"{_s(k)}, {_s(v)}" for k, v in pairs)
    return f"try_element_at(map({body}), {key_sql})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL text over column names


def month_name_sql(month: str) -> str:
    return _map_lookup_sql(zip(range(1, 13), MONTH_NAMES), _q(month))


def day_name_sql(day_of_week: str, full: bool = False) -> str:
    return _map_lookup_sql(zip(range(1, 8), DAY_NAMES_FULL if full else DAY_NAMES), _q(day_of_week))


def season_sql(month: str) -> str:
    return _map_lookup_sql([(m, name) for name, months in SEASONS for m in months], _q(month))


def quarter_sql(month: str) -> str:
    m = _q(month)
    return f"CASE WHEN {m} BETWEEN 1 AND 12 THEN concat('Q', CAST(floor(({m} - 1) / 3) + 1 AS STRING)) END"


def route_sql(origin: str, destination: str) -> str:
    return f"concat({_q(origin)}, {_s(ROUTE_ARROW)}, {_q(destination)})"


def cancel_description_sql(reason: str, other: str = NOT_CANCELLED) -> str:
    return f"coalesce({_map_lookup_sql(CANCELLATION_REASONS, _q(reason))}, {_s(other)})"


def otp_flag_sql(arrival_delay: str, cancelled: str, grace: float = 15.0) -> str:
    return f"CAST(({_q(arrival_delay)} <= {float(grace)!r}D) AND ({_q(cancelled)} = 0) AS INT)"


def delay_category_sql(arrival_delay: str) -> str:
    d = _q(arrival_delay)
    arms = " ".join(f"WHEN {d} <= {bound!r}D THEN {_s(label)}" for bound, label in DELAY_CLASSES if bound is not None)
    return f"CASE {arms} ELSE {_s(DELAY_CLASSES[-1][1])} END"


def departure_hour_sql(hhmm: str) -> str:
    """Hour of an HHMM time: zero-pad to four digits and take two (2400 gives 24); null gives -1.

    Ordinary times (0 to 9999) take the arithmetic shortcut ``HHMM div 100``;
    other values go through the padded text, which gives the same answer for
    ordinary times.
    """
    whole = f"CAST(floor(CAST({_q(hhmm)} AS DOUBLE)) AS BIGINT)"
    text = f"format_string('%04d', {whole})"
    slow = f"coalesce(try_cast(substring({text}, 1, 2) AS INT), -1)"
    return f"CASE WHEN {whole} BETWEEN 0 AND 9999 THEN CAST({whole} DIV 100 AS INT) ELSE {slow} END"


def parse_number_sql(text: str) -> str:
    """Plain decimal text as double; anything else (``1,042``, ``NaN``, ``-``) is null."""
    t = _q(text)
    return f"CASE WHEN {t} RLIKE {_s(NUMBER_PATTERN)} THEN try_cast({t} AS DOUBLE) END"


def clean_measure_sql(name: str, is_text: bool = False) -> str:
    """A measure as a double where null, NaN and unparseable text become 0."""
    value = parse_number_sql(name) if is_text else f"CAST({_q(name)} AS DOUBLE)"
    return f"coalesce(nanvl({value}, 0.0D), 0.0D)"


# Column versions


def month_name(month: Column | str) -> Column:
    """``Jan`` .. ``Dec`` for 1..12, else null."""
    if isinstance(month, str):
        return F.expr(month_name_sql(month))
    return F.try_element_at(F.create_map(*[F.lit(x) for p in zip(range(1, 13), MONTH_NAMES) for x in p]), month)


def day_name(day_of_week: Column | str, full: bool = False) -> Column:
    """``Mon`` .. ``Sun`` (or ``Monday`` ..) for 1..7, else null."""
    if isinstance(day_of_week, str):
        return F.expr(day_name_sql(day_of_week, full))
    names = DAY_NAMES_FULL if full else DAY_NAMES
    return F.try_element_at(F.create_map(*[F.lit(x) for p in zip(range(1, 8), names) for x in p]), day_of_week)


def season(month: str) -> Column:
    """Season label for a month number, else null."""
    return F.expr(season_sql(month))


def quarter(month: str) -> Column:
    """``Q1`` .. ``Q4`` for months 1..12, else null."""
    return F.expr(quarter_sql(month))


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """``origin → destination``; null if either end is null."""
    return F.concat(_col(origin), F.lit(ROUTE_ARROW), _col(destination))


def cancel_description(reason: str, other: str = NOT_CANCELLED) -> Column:
    """Decoded cancellation reason; unknown codes and null give ``other``."""
    return F.expr(cancel_description_sql(reason, other))


def known_cancel_reason(reason: str) -> Column:
    """Decoded cancellation reason, null for anything but A, B, C or D."""
    return F.expr(_map_lookup_sql(CANCELLATION_REASONS, _q(reason)))


def otp_flag(arrival_delay: str, cancelled: str, grace: float = 15.0) -> Column:
    """1 when the flight operated and arrived at most ``grace`` minutes late."""
    return F.expr(otp_flag_sql(arrival_delay, cancelled, grace))


def delay_category(arrival_delay: str) -> Column:
    """Arrival-delay class label; the last class catches everything above."""
    return F.expr(delay_category_sql(arrival_delay))


def departure_hour(hhmm: str) -> Column:
    """Hour of an HHMM time; 2400 is 24 and a null or unusable value is -1."""
    return F.expr(departure_hour_sql(hhmm))


def first_word(name: Column | str) -> Column:
    """First whitespace-separated word of a name."""
    return F.regexp_extract(_col(name), r"(\S+)", 1)


def airport_label(code: Column | str, city: Column | str) -> Column:
    """``code · city``, with a missing city as the empty string."""
    return F.concat(_col(code), F.lit(AIRPORT_SEPARATOR), F.coalesce(_col(city), F.lit("")))


def parse_number(text: Column | str) -> Column:
    """Parse plain decimal text to double; anything else is null."""
    if isinstance(text, str):
        return F.expr(parse_number_sql(text))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def clean_measure(c: str, is_text: bool = False) -> Column:
    """A measure as a double where null, NaN and unparseable text become 0."""
    return F.expr(clean_measure_sql(c, is_text))
