"""Parse statistics API responses, which wrap records in a ``{"response": {"total", "data": [...]}}`` JSON envelope."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import to_number
from gridtally.operators.columns import add_column_without_inlining

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_envelopes(
    responses: DataFrame, fields: Sequence[str], array: str = "data"
) -> DataFrame:
    """Add the parsed ``records``, the reported ``total`` and, for invalid responses, a ``problem`` column.

    Each record is a struct of ``fields`` typed as strings, since measures arrive as strings, numbers or null.
    ``records`` is empty for valid JSON that lacks the array, and null when ``problem`` is set.
    """
    record_schema = f"struct<{', '.join(f'`{field}`: string' for field in fields)}>"
    # Spark's parser ignores anything after the first JSON value. Wrapping the body makes trailing content an error.
    wrapped_body = F.concat(F.lit('{"body":'), "body", F.lit(',"closed":true}'))
    is_http_ok = F.col("http_status") == HTTP_OK

    def parse_body(element_type: str) -> Column:
        response_schema = f"struct<total: string, `{array}`: array<{element_type}>>"
        schema = (
            f"body struct<response: {response_schema}>, closed boolean, mismatch string"
        )
        return F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)

    # Bodies that match the schema are parsed once. Only the rest are validated as JSON and then parsed
    # element by element, so that one malformed element does not discard the rest of its page.
    matches_schema = F.expr("_regular.closed IS TRUE AND _regular.mismatch IS NULL")
    is_json = F.try_variant_get(F.try_parse_json(wrapped_body), "$.closed", "boolean")
    parsed_df = add_column_without_inlining(
        responses, "_regular", F.when(is_http_ok, parse_body(record_schema))
    )
    parsed_df = add_column_without_inlining(
        parsed_df,
        "_irregular",
        F.when(is_http_ok & ~matches_schema & is_json, parse_body("string")),
    )

    error_reason = (
        F.when(F.isnull("http_status"), "timed_out")
        .when(~is_http_ok, F.format_string("http_%s", "http_status"))
        .when(~matches_schema & F.isnull("_irregular"), "invalid_json")
    )
    fallback_records = F.transform(
        f"_irregular.body.response.{array}",
        lambda element: F.from_json(element, record_schema),
    )
    records = F.when(
        matches_schema, F.col(f"_regular.body.response.{array}")
    ).otherwise(fallback_records)
    total = F.when(matches_schema, F.col("_regular.body.response.total")).otherwise(
        F.col("_irregular.body.response.total")
    )
    return parsed_df.withColumns(
        {
            "problem": error_reason,
            "total": to_number(total),
            "records": F.when(error_reason.isNull(), F.coalesce(records, F.array())),
        }
    ).drop("_regular", "_irregular")


def scan_json_envelope(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode valid responses into one row per ``record``, with its zero-based ``position``.

    ``truncated`` flags responses whose reported total exceeds their record count, e.g. because of a row limit.
    """
    is_truncated = F.coalesce(F.col("total") > F.array_size("records"), F.lit(False))
    parsed_df = parse_envelopes(responses, fields).withColumn("truncated", is_truncated)
    passthrough_columns = [name for name in responses.columns if name != "body"]
    return parsed_df.select(
        *passthrough_columns,
        "truncated",
        F.posexplode("records").alias("position", "record"),
    )


def scan_facet_catalog(responses: DataFrame) -> DataFrame:
    """Return each response's product catalog as ordered ``(id, name)`` ``entries``, null for invalid responses."""
    parsed_df = parse_envelopes(responses, ["id", "name"], array="facets")
    return parsed_df.select("response_id", "area", F.col("records").alias("entries"))


def get_rejected_responses(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return failed and non-JSON responses with their original columns and a rejection ``reason``."""
    rejected_df = parse_envelopes(responses, fields).filter(F.isnotnull("problem"))
    return rejected_df.select(*responses.columns, F.col("problem").alias("reason"))
