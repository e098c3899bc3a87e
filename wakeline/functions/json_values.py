"""Parse JSON that may not match the expected schema or types.

Known fields are parsed with a fixed schema for speed. Checks on the original JSON types and structure use Spark's
variant type. In both cases keys are case-sensitive, and text after the first value is ignored.
"""

# The extra field added by parse_fields(). It is non-null if any part of the input didn't match the schema.
CORRUPT_RECORD_FIELD = "_misfit"


def parse_fields(text: str, schema: str) -> str:
    """Parse standard JSON into a struct of ``schema`` plus ``CORRUPT_RECORD_FIELD``.

    Blank text returns null. A field with the wrong type is set to null.
    """
    options = f"""map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '{CORRUPT_RECORD_FIELD}',
                      'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""
    return f"from_json({text}, '{schema}, {CORRUPT_RECORD_FIELD} STRING', {options})"


def is_object(text: str, parsed: str) -> str:
    """Check whether text starts with a complete JSON object, reparsing only rows flagged by :func:`parse_fields`."""
    is_complete = f"{parse_object(text, 'MAP<STRING, VARIANT>')} IS NOT NULL"
    return f"({parsed} IS NOT NULL AND ({parsed}.{CORRUPT_RECORD_FIELD} IS NULL OR {is_complete}))"


def parse_object(text: str, data_type: str) -> str:
    """Parse the leading JSON object as the struct or map type ``data_type``. Return null for any other input."""
    return f"try_variant_get(try_parse_json({text}), '$', '{data_type}')"


def kind(value: str) -> str:
    """Return a variant's type name, or null if the value is absent.

    The name is one of VOID (JSON null), BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY or OBJECT.
    """
    return (
        f"substring_index(substring_index(schema_of_variant({value}), '<', 1), '(', 1)"
    )


def is_number(value: str) -> str:
    """Check whether a value is a JSON number. Numeric strings don't count."""
    return f"({kind(value)} IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"


def get_json_field(text: str, key: str) -> str:
    """Extract a top-level field as a variant, which is SQL null only if the key is absent."""
    return f"try_variant_get(try_parse_json({text}), '$.{key}')"


def as_string(value: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN CAST({value} AS STRING) END"
