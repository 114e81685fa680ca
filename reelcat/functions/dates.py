"""Date typing for landed text and for Extended-JSON ``$date`` wrappers.

All results are instants at midnight UTC (or the exact instant for wrapped
dates), computed without depending on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A calendar day written exactly as four, two and two ASCII digits.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_DATE_WRAPPER = T.StructType([T.StructField("$date", T.StringType())])
_NUMBER_LONG = T.StructType([T.StructField("$numberLong", T.StringType())])
_INTEGER_TEXT = r"^-?[0-9]+$"
# Epoch milliseconds of the first and last instant of the years 1 to 9999
_FIRST_MILLIS, _LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def day_text_to_date(text: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day as a DATE; anything else null.

    Empty text, impossible days (``2023-02-30``) and unpadded forms
    (``2023-7-9``) give null instead of failing the job.
    """
    return F.when(text.rlike(DAY_TEXT_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_to_utc_midnight(day: Column) -> Column:
    """A DATE as the instant of its midnight in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))


def parse_day_text(text: Column, strict: bool = False) -> Column:
    """Landed ``yyyy-MM-dd`` text as a timestamp at midnight UTC, else null.

    With ``strict`` any non-null text that is not such a day fails the job
    instead of becoming null.
    """
    day = day_text_to_date(text)
    if strict:
        day = F.when(text.isNull() | day.isNotNull(), day).otherwise(
            F.raise_error(F.concat(F.lit("not a yyyy-MM-dd day: "), text))
        )
    return date_to_utc_midnight(day)


def encode_ejson_date(ts: Column) -> Column:
    """Wrap a timestamp as ``{"$date": <epoch milliseconds>}``; null stays null."""
    return F.when(ts.isNotNull(), F.struct(F.unix_millis(ts).alias("$date")))


def decode_ejson_date(raw: Column) -> Column:
    """Decode a date field read as JSON text into a UTC timestamp.

    Accepts ``{"$date": <epoch ms>}``, ``{"$date": "<ISO-8601 instant>"}``,
    ``{"$date": {"$numberLong": "<ms>"}}`` and bare ``yyyy-MM-dd`` text
    (midnight UTC). Empty, invalid or null input gives null.
    """
    inner = F.from_json(raw, _DATE_WRAPPER).getField("$date")
    number_long = F.from_json(inner, _NUMBER_LONG).getField("$numberLong")
    millis = F.coalesce(
        F.when(inner.rlike(_INTEGER_TEXT), inner.try_cast("long")),
        F.when(number_long.rlike(_INTEGER_TEXT), number_long.try_cast("long")),
    )
    return F.coalesce(
        F.timestamp_millis(F.when(millis.between(_FIRST_MILLIS, _LAST_MILLIS), millis)),
        F.when(~inner.startswith("{"), inner.try_cast("timestamp")),
        F.when(inner.isNull(), parse_day_text(raw)),
    )
