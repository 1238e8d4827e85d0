"""Strict RFC 4180 CSV validation, parsing and serialization as Spark SQL expressions.

Spark's CSV reader repairs malformed quoting, skips blank lines, validates only the columns a query
uses and cannot report which field is invalid, so it is unsuitable for loads that must reject bad input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.sources.layouts import Family, Field

# Possessive quantifiers keep matching linear-time and non-recursive, regardless of line length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_NUMBER = r"^([0-9]++)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?\z"


def line_error(line: str, family: Family) -> str:
    """Return SQL for a data line's validation error: a struct of `reason` and `field_no`, or null if it is valid.

    The reason is 'shape' for malformed quoting or a wrong field count. Otherwise the first invalid field
    gives 'integer', 'code' or 'length'. A fast-path regex accepts typical lines without splitting them.
    """
    record = _strip_carriage_return(line)
    fast_path = ",".join(_fast_path_pattern(field) for field in family.fields)
    field_specs = ", ".join(
        f"struct('{field.kind}' AS kind, {field.limit} AS width)"
        for field in family.fields
    )
    field_errors = f"""zip_with({_split_fields(record)}, array({field_specs}), (value, field) -> CASE
        WHEN value IS NULL THEN NULL
        WHEN field.kind = 'integer' THEN IF({_is_integer("value")}, NULL, 'integer')
        WHEN field.kind = 'code' THEN IF({_is_code("value", "field.width")}, NULL, 'code')
        WHEN length(value) > field.width THEN 'length' END)"""
    return rf"""CASE
        WHEN {line} RLIKE r'^{fast_path}\r?\z' THEN NULL
        WHEN NOT {has_shape(line, family)} THEN struct('shape' AS reason, int(NULL) AS field_no)
        ELSE get(filter(transform({field_errors}, (fault, i) -> struct(fault AS reason, i + 1 AS field_no)),
                        found -> found.reason IS NOT NULL), 0)
        END"""


def has_shape(line: str, family: Family) -> str:
    """Return SQL that checks a line for valid quoting and the field count expected by `family`."""
    return rf"{_strip_carriage_return(line)} RLIKE r'^{_FIELD}(?:,{_FIELD}){{{len(family.fields) - 1}}}\z'"


def split_line(line: str, family: Family) -> Column:
    """Split a valid line into an array of field values for `typed_value`."""
    if family.has_text:
        return F.expr(_split_fields(_strip_carriage_return(line)))
    return F.expr(f"""split(replace({_strip_carriage_return(line)}, '"'), ',')""")


def typed_value(value: str, field: Field) -> str:
    """Return SQL that casts a valid value to its field's type. A double represents any 15-digit code exactly."""
    if field.kind == "code":
        return f"lpad(string(try_cast(try_cast({value} AS double) AS bigint)), {field.limit}, '0')"
    return f"try_cast({value} AS int)" if field.kind == "integer" else value


def csv_record(*columns: str) -> Column:
    """Serialize columns as one CSV record. Nulls become empty fields, and empty strings are quoted."""
    fields = (rf"""CASE WHEN `{name}` IS NULL THEN ''
            WHEN string(`{name}`) RLIKE r'^\z|[",\r\n]' THEN concat('"', replace(string(`{name}`), '"', '""'), '"')
            ELSE string(`{name}`) END""" for name in columns)
    return F.expr(f"concat_ws(',', {', '.join(fields)})")


def _strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _split_fields(record: str) -> str:
    return f"""transform(regexp_extract_all(concat({record}, ','), r'({_FIELD}),', 1), raw -> CASE
        WHEN startswith(raw, '"') THEN replace(substring(raw, 2, length(raw) - 2), '""', '"')
        WHEN raw != '' THEN raw END)"""


def _fast_path_pattern(field: Field) -> str:
    """Return a regex for a field's common formats. Any match is guaranteed to be valid."""
    if field.kind == "integer":
        return "[0-9]{0,9}+"
    if field.kind == "code":
        return rf"[0-9]{{1,{field.limit}}}+(?:\.0)?+"
    return rf'(?:"[^"]{{0,{field.limit}}}+"|[^",\r\n]{{0,{field.limit}}}+)'


def _is_integer(value: str) -> str:
    return rf"{value} RLIKE r'^ *+[+-]?[0-9]++ *+\z' AND try_cast({value} AS int) IS NOT NULL"


def _is_code(value: str, width: str) -> str:
    """Return SQL that checks for a whole number of at most `width` digits, inspecting the text to avoid rounding."""
    integer_part, fraction, exponent = (
        f"regexp_extract({value}, r'{_NUMBER}', {group})" for group in (1, 2, 3)
    )
    digits = f"concat({integer_part}, {fraction})"
    decimal_pos = (
        f"(length({integer_part}) + coalesce(try_cast({exponent} AS double), 0))"
    )
    leading_zeros = f"(length({digits}) - length(trim(LEADING '0' FROM {digits})))"
    last_nonzero = f"length(trim(TRAILING '0' FROM {digits}))"
    return f"""{value} RLIKE r'{_NUMBER}'
        AND ({last_nonzero} = 0 OR ({decimal_pos} >= {last_nonzero} AND {decimal_pos} - {leading_zeros} <= {width}))"""
