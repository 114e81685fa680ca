"""Response bodies as text, as the service sent them, turned into landed pages and credits.

A body counts as parsed if it is one complete JSON object. Its fields map by name;
a missing or mistyped one is null by itself, and unknown ones are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.functions.json_values import is_complete_object, typed_field

TRENDING, CREDITS = "trending", "credits"
# These come from the request, all other fields of a page or of credits from the body
REQUEST = ("feed", "run_date", "request_page", "landed_at")


def _parsed(responses: DataFrame) -> DataFrame:
    """Adds ``value``, the body as a variant, null if it is not one complete object."""
    return responses.withColumn("value", F.when(is_complete_object(F.col("body")), F.try_parse_json("body")))


def _fields(schema: T.StructType) -> list:
    return [F.col(f.name) if f.name in REQUEST else typed_field(F.col("value"), f).alias(f.name) for f in schema.fields if f.name != "_corrupt_record"]


def response_pages(responses: DataFrame) -> DataFrame:
    """Trending responses as landed pages; the text of an unparsed one is in ``_corrupt_record``."""
    pages = _parsed(responses.where((F.col("endpoint") == TRENDING) & F.col("request_page").isNotNull()))
    return pages.select(*_fields(schemas.PAGE), F.when(F.col("value").isNull(), F.col("body")).alias("_corrupt_record"))


def response_credits(responses: DataFrame, schema: T.StructType = schemas.CREDITS) -> DataFrame:
    """Parsed credits responses as landed credits, with the fields of ``schema``."""
    return _parsed(responses.where(F.col("endpoint") == CREDITS)).where(F.col("value").isNotNull()).select(*_fields(schema))


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Responses that no ingest can use, as they landed, each with a ``reason``."""
    refused = F.try_variant_get("value", "$.success", "boolean").eqNullSafe(False)
    reason = (
        F.when(~F.coalesce(F.col("endpoint").isin(TRENDING, CREDITS), F.lit(False)), "unknown_endpoint")
        .when((F.col("endpoint") == TRENDING) & F.col("request_page").isNull(), "no_request_page")
        .when(F.col("value").isNull(), "unparsed")
        .when(refused, "refused")
    )
    return _parsed(responses).withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("value")
