"""Parse numbers, timestamps and names from raw text. Malformed input returns null instead of raising an error."""

NUMBER_PATTERN = r"\A\s*+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?))|(?i:nan))\s*+\z"
DECIMAL_PATTERN = r"\A\s*+[+-]?+\d++(?:\.\d*+)?+\s*+\z"
FINITE_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
INTEGER_PATTERN = r"\A[+-]?+\d++\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def number(text: str) -> str:
    """Parse a double from NaN, Infinity, or a decimal with optional sign, fraction and exponent.

    The pattern rejects Java literals, such as ``1d`` and ``0x1p3``, that Spark's cast would otherwise accept.
    """
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def _digits_and_point(text: str) -> tuple[str, str]:
    """Return a finite number's digits and the position of its decimal point after applying the exponent."""
    integer_length = rf"length(regexp_extract({text}, r'\A[\s+-]*+(\d*+)', 1))"
    exponent = rf"coalesce(try_cast(regexp_extract({text}, r'[eE]([+-]?+\d++)', 1) AS DOUBLE), 0)"
    # Cap the padding: twenty extra zeros are already enough to overflow a bigint.
    point_index = (
        f"int(greatest(0, least({integer_length} + {exponent}, length({text}) + 20)))"
    )
    return rf"regexp_replace({text}, r'[eE].*+|\D', '')", point_index


def whole_number(text: str) -> str:
    """Parse a bigint, truncating toward zero so that ``7.0`` and ``7.9`` both become 7.

    Return null if the number isn't finite or exceeds 64 bits. The digits are never cast to a double, which would
    lose precision for IDs above 2**53.
    """
    digits, point_index = _digits_and_point(text)
    integer_part = rf"concat(IF({text} RLIKE r'\A\s*+-', '-0', '0'), rpad({digits}, {point_index}, '0'))"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN substring_index({text}, '.', 1) "
        f"WHEN {text} RLIKE r'{FINITE_PATTERN}' THEN {integer_part} END AS BIGINT)"
    )


def has_fraction(text: str) -> str:
    """Check whether a finite number has a nonzero fraction, however small, that :func:`whole_number` truncates."""
    digits, point_index = _digits_and_point(text)
    return f"(substring({digits}, {point_index} + 1) RLIKE '[1-9]')"


def is_finite(value: str) -> str:
    """Check whether a double is neither NaN nor infinite. Return null for null input."""
    return f"(abs({value}) < double('Infinity'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def utc_time(text: str) -> str:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return (
        f"CASE WHEN {text} RLIKE r'{TIME_PATTERN}' "
        f"THEN timestamp_seconds(unix_timestamp(try_cast({text} AS TIMESTAMP_NTZ))) END"
    )


def parse_strict_date(text: str) -> str:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces. Return null if the result is empty."""
    return f"nullif(trim({text}), '')"


def utf8_text(raw: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    # Matches a well-formed UTF-8 sequence, with each byte represented by one Latin-1 character.
    utf8_pattern = (
        r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
        r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
        r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
    )
    sanitized = (
        rf"regexp_replace(decode({raw}, 'ISO-8859-1'), r'\G((?:{utf8_pattern})*+)[\x80-\xFF]', "
        "concat('$1', decode(X'EFBFBD', 'ISO-8859-1')))"
    )
    return f"CAST(IF(is_valid_utf8(CAST({raw} AS STRING)), {raw}, encode({sanitized}, 'ISO-8859-1')) AS STRING)"


def csv_fields(line: str) -> str:
    """Split a CSV line into a variable-length array of fields, removing RFC 4180 quoting."""
    quoted_pattern = '"((?:[^"]|"")*+)"?'
    field_pattern = rf"r'(?s)\A{quoted_pattern}(.*)'"
    content = f"regexp_extract(field, {field_pattern}, 1)"
    suffix = f"regexp_extract(field, {field_pattern}, 2)"
    unquoted = f"""IF(startswith(field, '"'), concat(replace({content}, '""', '"'), {suffix}), field)"""
    fields = f"regexp_extract_all(concat(',', {line}), r',((?:{quoted_pattern})?+[^,]*+)', 1)"
    return f"""IF(contains({line}, '"'), transform({fields}, field -> {unquoted}), split({line}, ','))"""
