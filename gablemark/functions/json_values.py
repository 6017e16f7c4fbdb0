"""Strictly typed JSON parsing using Spark's variant type.

Casting alone is too lenient for dirty payloads: it coerces both "12" and 12.5 to the integer 12. These helpers
check the JSON type first and return null on a mismatch.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.binding import let

# JSON reader and writer options. Spark's default format truncates timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Each match starts where the previous one ended and skips string literals to find the next unquoted NaN or number.
_NEXT_NAN = rf'\G((?:{_STRING}|[^"N]++)*+)NaN'
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})'

# A Unicode noncharacter, which is reserved for internal use and does not occur in text.
_NUMBER_MARKER = "\ufdd0"

_END_MARKER = uuid4().hex


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str, path: str = ""
) -> DataFrame:
    """Add `output_col` with the value at `path` (such as '.value') in the JSON `text`, parsed as `schema`.

    Malformed JSON yields null. A field that does not match its type becomes null without affecting other fields.
    For duplicate keys the last value is used, which requires enabling `allowDuplicateKeys` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content after the first value. To detect it, wrap the text in an array with a random
    # sentinel: the text is valid only if the sentinel is parsed as the second element.
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    )

    def extract_value(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "string") == _END_MARKER
        return F.when(is_valid, F.try_variant_get(parsed, f"$[0]{path}", schema))

    return df.withColumn(output_col, let(wrapped_json, extract_value))


def nan_as_null(text: Column) -> Column:
    """Replace unquoted NaN with null. Some services send it even though it is not valid JSON."""
    return F.when(
        text.contains("NaN"), F.regexp_replace(text, _NEXT_NAN, "$1null")
    ).otherwise(text)


def json_type(value: Column) -> Column:
    """Return the type name: BIGINT, DECIMAL, DOUBLE, STRING, BOOLEAN, OBJECT, ARRAY, or VOID for a JSON null."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def json_number(value: Column) -> Column:
    return F.when(
        json_type(value).isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_json_true(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
    ).otherwise(False)


def quote_json_numbers(text: Column) -> Column:
    """Quote each JSON number and prefix it with a marker, so parsing preserves literals such as 41.50 and 1e3."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def raw_json_text(value: Column) -> Column:
    """Recover the original text of a value parsed as a string after `quote_json_numbers`.

    Strings are trimmed of surrounding spaces. Other values are returned as written, so 41.0 and 41 remain
    distinct. Nested objects and arrays lose only their whitespace.
    """
    marker = F.lit(_NUMBER_MARKER)
    return (
        F.when(value.startswith(marker), F.substr(value, F.lit(2)))
        .when(
            value.contains(marker),
            F.regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*)"', "$1"),
        )
        .otherwise(F.trim(value))
    )


def last_of_each_name(members: Column) -> Column:
    """Deduplicate the keys of a map returned by `from_json`, keeping the last value for each key."""
    keys = F.map_keys(members)
    last_entries = F.filter(
        F.reverse(F.map_entries(members)),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == index + 1,
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last_entries)
    ).otherwise(members)
