"""Character-by-character reference parser and validator for delivered CSV files."""

import re
from fractions import Fraction

from halfmile.sources.layouts import FAMILIES

FAMILIES_BY_NAME = {family.name: family for family in FAMILIES}
_YEARLY_FILE_PATTERN = re.compile(
    r"[a-z]{2}_(od_main|od_aux|[rw]ac_S(?:000|[AEI]0[123]))_JT0([0-5])_([0-9]{4})\.csv"
)
_SINGLE_FILE_PATTERN = re.compile(
    r"[a-z]{2}_(xwalk|acs_population|acs_workers|decennial_population)\.csv"
)


class BadLine(Exception):
    """Raised with the reason and field number when a line fails validation."""


def parse_file_name(file_name):
    if match := _SINGLE_FILE_PATTERN.fullmatch(file_name):
        return match[1], {}
    if not (match := _YEARLY_FILE_PATTERN.fullmatch(file_name)):
        return None, {}
    (family, variant), job_type, year = (
        match[1].split("_"),
        int(match[2]),
        int(match[3]),
    )
    if family == "od":
        return family, {
            "year": year,
            "jt": 1 if variant == "main" else 2,
            "seg": None,
            "job_type": job_type,
        }
    return family, {"year": year, "jt": job_type, "seg": variant}


def split_record(line):
    values, value, state = [], None, "start"
    for character in line.removesuffix("\r") + ",":
        if state == "quoted":
            value, state = (
                (value, "closed") if character == '"' else (value + character, state)
            )
        elif character == ",":
            values.append(value)
            value, state = None, "start"
        elif character == '"' and state != "plain":
            value = "" if state == "start" else value + '"'
            state = "quoted"
        elif state == "closed" or character in '"\r\n':
            raise BadLine("shape", None)
        else:
            value, state = (value or "") + character, "plain"
    if state == "quoted":
        raise BadLine("shape", None)
    return values


def parse(line, family):
    """Parse a line into typed values keyed by field name."""
    fields = FAMILIES_BY_NAME[family].fields
    values = split_record(line)
    if len(values) != len(fields):
        raise BadLine("shape", None)
    return {
        field.name: _parse_field(value, field, field_no)
        for field_no, (field, value) in enumerate(zip(fields, values), 1)
    }


def _parse_field(value, field, field_no):
    if value is None:
        return None
    if field.kind == "integer":
        if re.fullmatch(" *[+-]?[0-9]+ *", value) and -(2**31) <= int(value) < 2**31:
            return int(value)
        raise BadLine("integer", field_no)
    if field.kind == "code":
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value):
            code = Fraction(value)
            if code.denominator == 1 and code < 10**field.limit:
                return str(code).zfill(field.limit)
        raise BadLine("code", field_no)
    if len(value) > field.limit:
        raise BadLine("length", field_no)
    return value
