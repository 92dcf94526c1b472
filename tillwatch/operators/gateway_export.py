"""Parse the gateway's raw export of late-arriving and corrected responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillwatch.functions.columns import first_matching_label
from tillwatch.functions.strict_json import parse_object

OK = "ok"

# Maps each gateway report column to its JSON key in the export.
JSON_KEY_BY_COLUMN = {
    "token": "token",
    "gateway_succeeded": "Succeeded",
    "message": "Message",
    "gateway_sub_type": "Metadata_sub_transaction_type",
    "gateway_order_type": "Metadata_order_type",
}
_JSON_KEYS = list(JSON_KEY_BY_COLUMN.values())


def parse_export(export: DataFrame) -> DataFrame:
    """Parse each line into a validation ``verdict`` and five response columns (null unless ``ok``).

    A line is ``malformed`` if it is not a single JSON object, or ``no_token`` if it has no token.
    """
    line = col("line")
    has_token = line["token"] != ""
    verdict = first_matching_label(
        {"malformed": line.isNull(), OK: has_token}, otherwise="no_token"
    )
    fields = (
        when(has_token, line[key]).alias(column)
        for column, key in JSON_KEY_BY_COLUMN.items()
    )
    parsed = export.withColumn("line", parse_object(col("raw_line"), _JSON_KEYS))
    return parsed.select(*export.columns, verdict.alias("verdict"), *fields)
