"""Parse raw HTTP responses from the regional demand feed into typed daily rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.clock import timestamp_from_date
from meterwise.functions.parsing import to_iso_date, to_number, with_pushdown_barrier

HTTP_OK = 200

# Only the payload fields in use. ``value`` may be a JSON number or string; both parse as strings.
_ITEM_SCHEMA = "struct<period: string, respondent: string, value: string>"
_PAYLOAD_SCHEMA = f"struct<response: struct<data: array<{_ITEM_SCHEMA}>>>"
# Spark ignores anything after the first JSON value. To detect trailing text, wrap the payload in an
# envelope, followed by a sentinel key set to the payload's hash. Trailing text then makes the
# envelope invalid, adds an extra field, or closes it before the sentinel key.
_ENVELOPE_SCHEMA = f"fields map<string, {_PAYLOAD_SCHEMA}>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten successful, well-formed responses into one row per item with a valid period.

    ``item_no`` is the item's index in its response, and ``demand`` is null if the item has no
    numeric value. Periods are not deduplicated within or across responses.
    """
    items = _with_items(responses.filter(F.col("status_code") == HTTP_OK)).select(
        "response_id", "fetched_at", F.posexplode("items").alias("item_no", "item")
    )
    return items.filter(_has_valid_period(F.col("item"))).select(
        "response_id",
        "item_no",
        "fetched_at",
        "item.respondent",
        timestamp_from_date(to_iso_date(F.col("item.period"))).alias("period"),
        to_number("item.value").alias("demand"),
    )


def feed_problems(responses: DataFrame) -> DataFrame:
    """Return responses that :func:`flatten_responses` fully or partially drops, with the reason."""
    n_invalid = F.array_size(F.filter("items", lambda item: ~_has_valid_period(item)))
    failed = ~F.col("status_code").eqNullSafe(HTTP_OK)
    problem = (
        F.when(failed, "failed_request")
        .when(F.col("items").isNull(), "malformed_payload")
        .when(n_invalid > 0, "invalid_periods")
    )
    return (
        _with_items(responses)
        .select(
            "response_id",
            "fetched_at",
            "status_code",
            problem.alias("problem"),
            F.coalesce(F.when(~failed, n_invalid), F.lit(0)).alias("n_invalid_periods"),
        )
        .filter(F.col("problem").isNotNull())
    )


def require_successful_response(responses: DataFrame) -> None:
    """Raise ``ValueError`` if no response has HTTP status 200."""
    if responses.filter(F.col("status_code") == HTTP_OK).isEmpty():
        raise ValueError(
            f"the demand feed is unavailable: no response has status {HTTP_OK}"
        )


def _with_items(responses: DataFrame) -> DataFrame:
    """Add ``items``: the payload's array of objects, or null if the payload is malformed."""
    sentinel_key = F.md5("payload")
    wrapped = F.format_string(
        '{"fields":{"payload":%s,"%s":null}}', "payload", sentinel_key
    )
    envelope = F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    items = F.col("envelope.fields")["payload"]["response"]["data"]
    is_valid = (
        (F.map_keys("envelope.fields") == F.array(F.lit("payload"), sentinel_key))
        & F.col("envelope.corrupt").isNull()
        & F.forall(items, lambda item: item.isNotNull())
    )
    return with_pushdown_barrier(responses, envelope=envelope).withColumn(
        "items", F.when(is_valid, items)
    )


def _has_valid_period(item: Column) -> Column:
    return to_iso_date(item["period"]).isNotNull()
