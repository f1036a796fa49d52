"""Column expressions used by every operator.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python function is evaluated per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event kinds of the canonical tracking feed, compared exactly.
BUY_CLICK = "buy_click"
EMAIL_SUBMISSION = "email_submission"
QUANTITY_STEP = "quantity_step"
INTEREST_KINDS = (BUY_CLICK, EMAIL_SUBMISSION)

# Log content written for a buy click; a submission logs the address itself.
CLICK_CONTENT = "clicked buy"

# Tracking endpoints, compared exactly (no case folding, no query string).
BUY_PATH = "/api/track/buy"
EMAIL_PATH = "/api/track/email"

# The two counters a browser keeps in its local storage.
BUY_COUNTER_KEY = "buyClicksCount"
EMAIL_COUNTER_KEY = "emailSubmissionsCount"
COUNTER_KEYS = (BUY_COUNTER_KEY, EMAIL_COUNTER_KEY)

# The HTML Standard's syntax for a valid e-mail address (input type="email"),
# anchored with \A and \z because Java's $ also matches before a final newline.
EMAIL_PATTERN = (
    r"\A[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*+\z"
)

# ISO 8601 instants as browsers read them: a date, then maybe a time and an offset.
ISO_PATTERN = (
    r"\A[0-9]{4}(?:-[0-9]{2}(?:-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?)?)?\z"
)

# Display format of a dashboard date, e.g. 1/5/2024, 1:04:09 PM.
US_DATETIME_FORMAT = "M/d/yyyy, h:mm:ss a"

# Stage names of a visit's funnel.
BROWSING = "browsing"
SOLD_OUT = "sold_out"
SUBSCRIBED = "subscribed"

# Request outcomes.
OK = "ok"
HTTP_ERROR = "http_error"
NETWORK_ERROR = "network_error"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_click(kind: str | Column = "kind") -> Column:
    return col_(kind) == F.lit(BUY_CLICK)


def is_submission(kind: str | Column = "kind") -> Column:
    return col_(kind) == F.lit(EMAIL_SUBMISSION)


def is_interest(kind: str | Column = "kind") -> Column:
    return col_(kind).isin(*INTEREST_KINDS)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 on no rows."""
    return F.count(F.when(cond, F.lit(1)))


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def is_valid_email(address: str | Column) -> Column:
    """True when the whole string is a valid address for an HTML email field.

    NULL gives false, so the flag is never NULL.
    """
    return F.coalesce(col_(address).rlike(EMAIL_PATTERN), F.lit(False))


def clean_email(address: str | Column) -> Column:
    """The value an email field submits: CR and LF removed, then outer ASCII whitespace.

    Case is kept and NULL stays NULL.
    """
    no_breaks = F.regexp_replace(col_(address), r"[\r\n]", "")
    return F.regexp_replace(no_breaks, r"\A[\t\n\f\r ]+|[\t\n\f\r ]++\z", "")


def address_key(address: str | Column) -> Column:
    """What makes two typed addresses the same: the cleaned text, without ASCII case."""
    return F.translate(clean_email(address), string.ascii_uppercase, string.ascii_lowercase)


def request_outcome(status: str | Column = "status") -> Column:
    """ok for 2xx, network_error when no response came back, else http_error."""
    s = col_(status)
    return (F.when(s.between(200, 299), F.lit(OK))
            .when(s.isNull(), F.lit(NETWORK_ERROR))
            .otherwise(F.lit(HTTP_ERROR)))


def parse_leading_integer(value: str | Column) -> Column:
    """Read the leading integer of a stored string, the way a browser's parseInt does.

    Leading ASCII whitespace is skipped, then an optional sign; after ``0x`` or
    ``0X`` hexadecimal digits are read, otherwise decimal digits, up to the
    first other character.  No digits, or a value outside the signed 64-bit
    range, gives NULL.
    """
    v = col_(value)
    head = r"^\s*([+-]?)"
    sign = F.regexp_extract(v, head, 1)
    hex_digits = F.regexp_extract(v, head + r"0[xX]([0-9a-fA-F]*)", 2)
    is_hex = v.rlike(head + r"0[xX]")
    dec_digits = F.regexp_extract(v, head + r"([0-9]*)", 2)
    minus = F.when(sign == "-", F.lit("-")).otherwise(F.lit(""))
    significant_hex = F.regexp_replace(hex_digits, r"^0+", "")
    hex_value = (F.when(hex_digits == "", F.lit(None).cast("long"))
                 .when(F.length(significant_hex) > 16, F.lit(None).cast("long"))
                 .otherwise(F.concat(minus, F.conv(F.coalesce(F.nullif(significant_hex, F.lit("")), F.lit("0")), 16, 10))
                            .try_cast("long")))
    dec_value = (F.when(dec_digits == "", F.lit(None).cast("long"))
                 .otherwise(F.concat(minus, dec_digits).try_cast("long")))
    return F.when(v.isNull(), F.lit(None).cast("long")).when(is_hex, hex_value).otherwise(dec_value)


def stored_count(value: str | Column) -> Column:
    """A stored counter as a number: missing, NULL or '' is 0, else its leading integer."""
    v = col_(value)
    return F.when(v.isNull() | (v == ""), F.lit(0).cast("long")).otherwise(parse_leading_integer(v))


def parse_client_timestamp(value: str | Column) -> Column:
    """The instant a browser's ``new Date(x)`` gives for a dashboard timestamp.

    A number of at most 15 digits before the point (a JSON number arrives as its
    text) is epoch milliseconds; an ISO 8601 date, with or without a time, is that
    instant, UTC when it has no offset.  Anything else and NULL give NULL.  Needs a
    UTC session.
    """
    v = col_(value)
    millis = F.when(v.rlike(r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"),
                    F.timestamp_millis(v.try_cast("decimal(38,6)").cast("long")))
    with_seconds = F.regexp_replace(v, r"([T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:?[0-9]{2})?\z", "$1:00$2")
    iso = F.when(v.rlike(ISO_PATTERN), with_seconds.try_cast("timestamp"))
    return F.coalesce(millis, iso)


def format_us_datetime(ts: str | Column, tz: str = "UTC") -> Column:
    """Format an instant as M/d/yyyy, h:mm:ss a on the wall clock of ``tz``.

    Needs a UTC session; the shift to ``tz`` is explicit so the result does not
    depend on where the job runs.
    """
    t = col_(ts)
    if tz != "UTC":
        t = F.from_utc_timestamp(t, tz)
    return F.date_format(t, US_DATETIME_FORMAT)


def json_field_text(text: str | Column) -> Column:
    """The text if it can stand as the value of an object's field in JSON, else NULL.

    Spark's parsers stop at the end of the first value and don't see what follows.
    No such rest fits both into an object and into an array.  So whoever parses the
    result of this inside brackets, and finds one element, has one complete document.
    """
    t = col_(text)
    field = F.from_json(F.concat(F.lit('{"a":'), t, F.lit("}")), "a string", {"allowSingleQuotes": "false"})["a"]
    return F.when(field.isNotNull(), t)


def json_string_field(body: str | Column, field: str) -> Column:
    """The string value of a top-level field of a JSON object held as text.

    NULL when the text is NULL or not valid JSON, is not an object, lacks the
    field (the key is case-sensitive) or holds anything but a string there.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), json_field_text(body), F.lit("]")))
    path = f"$[0].{field}"
    value = F.variant_get(parsed, path, "variant")
    alone = F.variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone & (F.schema_of_variant(value) == "STRING"), F.try_variant_get(parsed, path, "string"))


def json_text(value: str | Column) -> Column:
    """A variant as text: strings as they are, other values as JSON, null as NULL.

    Numbers are written out in decimal, without an exponent.
    """
    v = col_(value)
    kind = F.schema_of_variant(v)
    number = F.try_variant_get(v, "$", "decimal(38,10)")
    plain = F.regexp_replace(number.cast("string"), r"\.?0+\z", "")
    whole = F.when(F.locate(".", number.cast("string")) > 0, plain).otherwise(number.cast("string"))
    return (F.when(F.is_variant_null(v), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .when(kind.isin("DOUBLE", "FLOAT") & number.isNotNull(), whole)
            .otherwise(F.to_json(v)))


def visit_stage(last_click: str | Column, last_submission: str | Column) -> Column:
    """Funnel stage from the positions of a visit's latest click and submission.

    Positions are values that order like ``(ts, event_id)``, or NULL.  No click is browsing;
    a submission at or after the latest click is subscribed; else sold out.
    """
    c, s = col_(last_click), col_(last_submission)
    return (F.when(c.isNull(), F.lit(BROWSING))
            .when(s.isNotNull() & (s >= c), F.lit(SUBSCRIBED))
            .otherwise(F.lit(SOLD_OUT)))
