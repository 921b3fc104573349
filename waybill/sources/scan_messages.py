"""Parsing of raw scanner messages. Each should be a single JSON object, but devices often send malformed payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.logic import all_of

# Fields are parsed as variants because a string type would silently accept a number, an array or an object.
_MESSAGE_SCHEMA = (
    "struct<tracking_number variant, scanned_at variant, facility_code variant, scan_type variant,"
    " scan_sequence variant, device struct<unit variant>, remark variant, _checksum bigint>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_STRING_FIELDS = (
    "tracking_number",
    "scanned_at",
    "facility_code",
    "scan_type",
    "remark",
)
_REQUIRED_FIELDS = (
    "tracking_number",
    "scanned_at",
    "facility_code",
    "scan_type",
    "scan_sequence",
)


def _cast_if_type_matches(field: Column, expected_type: str) -> Column:
    return F.when(
        F.schema_of_variant(field) == expected_type, field.try_cast(expected_type)
    )


def parse_messages(raw_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed fields and a ``well_formed`` flag. All fields of a malformed message are null.

    Required fields are ``tracking_number``, ``scanned_at``, ``facility_code``, ``scan_type`` and ``scan_sequence``.
    ``device_unit`` and ``remark`` are optional. Malformed payloads never fail the job.
    """
    # from_json accepts trailing text and partially parses truncated objects. To detect both, wrap the payload in an
    # array followed by its checksum, which is the second element only if the payload is exactly one complete value.
    checksum = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["),
        "payload",
        F.lit(',{"_checksum":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    parsed_df = raw_df.withColumn(
        "_elements",
        F.from_json(wrapped, f"array<{_MESSAGE_SCHEMA}>", _STRICT_JSON_OPTIONS),
    )

    message = F.get("_elements", 0)
    typed_fields = F.struct(
        *(
            _cast_if_type_matches(message[name], "STRING").alias(name)
            for name in _STRING_FIELDS
        ),
        _cast_if_type_matches(message["scan_sequence"], "BIGINT").alias(
            "scan_sequence"
        ),
        _cast_if_type_matches(message["device"]["unit"], "STRING").alias("device_unit"),
        F.get("_elements", 1)["_checksum"].eqNullSafe(checksum).alias("_is_one_value"),
    )
    # The generator blocks predicate pushdown, so filtering on a field does not parse the payload again.
    typed_df = parsed_df.select(*raw_df.columns, F.inline(F.array(typed_fields)))

    scanned_at = F.col("scanned_at")
    scan_sequence = F.col("scan_sequence")
    validated_fields = {
        "scanned_at": F.when(
            scanned_at.rlike(_TIMESTAMP_PATTERN), scanned_at.try_cast("timestamp")
        ),
        "scan_sequence": F.when(scan_sequence > 0, scan_sequence.try_cast("smallint")),
    }
    well_formed = all_of(
        [
            *(F.col(name).isNotNull() for name in _REQUIRED_FIELDS),
            F.col("_is_one_value"),
        ]
    )
    fields = (
        F.when(F.col("well_formed"), F.col(name)).alias(name)
        for name in (*_REQUIRED_FIELDS, "device_unit", "remark")
    )
    validated_df = typed_df.withColumns(validated_fields).withColumn(
        "well_formed", well_formed
    )
    return validated_df.select(*raw_df.columns, "well_formed", *fields)
