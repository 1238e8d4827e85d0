"""Parse metadata from source file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.sources.layouts import (
    FAMILIES,
    FLOW_PARTS,
    JOB_TYPES,
    OD,
    YEARLY_FAMILIES,
    Family,
)


def _suffix_pattern(family: Family) -> str:
    tags = f"_(?:{'|'.join(family.variants)})_JT0[{JOB_TYPES[0]}-{JOB_TYPES[-1]}]_[0-9]{{4}}"
    return (tags if family.variants else "") + r"\.csv\z"


_FAMILY_PATTERN = (
    "^[a-z]{2}_("
    + "|".join(f"{family.name}(?={_suffix_pattern(family)})" for family in FAMILIES)
    + ")"
)


def parse_family(file_name: str = "file_name") -> Column:
    """Return the family whose pattern matches the full file name (case-sensitive), or null if none does."""
    return F.expr(f"get(regexp_extract_all({file_name}, r'{_FAMILY_PATTERN}', 1), 0)")


def may_be_of(family: Family) -> str:
    """Return a SQL predicate that matches every `file_name` in this family and none from other families.

    It is cheap enough to run per row and is pushed down to the Parquet scan. Unrecognised names may also match.
    """
    return f"contains(file_name, '_{family.name}{'_' if family.variants else '.'}')"


def parse_name_tags(
    file_name: str = "file_name", family: str = "family"
) -> dict[str, Column]:
    """Extract `state`, `year`, `jt`, `seg` and `job_type` from a file name. Tags its family lacks are null.

    `jt` is the job type of an area file. For a flow file it is the part: 1 for main, 2 for aux.
    """
    is_yearly = f"{family} IN {tuple(member.name for member in YEARLY_FAMILIES)}"
    variant = f"split_part({file_name}, '_', 3)"
    job_type = f"int(substring({file_name}, -{len('n_YYYY.csv')}, 1))"
    part = f"int(array_position(array{FLOW_PARTS}, {variant}))"
    tags = {
        "state": f"CASE WHEN {family} IS NOT NULL THEN left({file_name}, 2) END",
        "year": f"CASE WHEN {is_yearly} THEN int(substring({file_name}, -{len('YYYY.csv')}, 4)) END",
        "jt": f"CASE WHEN {family} = '{OD.name}' THEN {part} WHEN {is_yearly} THEN {job_type} END",
        "seg": f"CASE WHEN {is_yearly} AND {family} != '{OD.name}' THEN {variant} END",
        "job_type": f"CASE WHEN {is_yearly} THEN {job_type} END",
    }
    return {name: F.expr(sql) for name, sql in tags.items()}


def strip_gz_suffix(file_name: Column | str) -> Column:
    return F.regexp_replace(file_name, r"\.gz\z", "")
