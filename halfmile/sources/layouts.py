"""File naming conventions and schemas for the seven families of delivered CSV files."""

from dataclasses import dataclass

BLOCK_DIGITS = 15
GROUP_DIGITS = 12
TRACT_DIGITS = 11
COUNTY_DIGITS = 5
STATE_DIGITS = 2
# Code columns stored as strings, mapped to their zero-padded width.
CODE_DIGITS = {
    **dict.fromkeys(("h_geocode", "w_geocode", "tabblk2010"), BLOCK_DIGITS),
    **dict.fromkeys(("bgrp", "acs_geoid", "census_geoid"), GROUP_DIGITS),
    "trct": TRACT_DIGITS,
    "ctycsub": 10,
    "mil": 13,
}


def _numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}{number:02d}" for number in range(1, count + 1))


# Published count columns, keyed by breakdown prefix.
FLOW_BREAKDOWNS = {
    "sa": _numbered_columns("sa", 3),  # age
    "se": _numbered_columns("se", 3),  # earnings
    "si": _numbered_columns("si", 3),  # sector
}
WORKER_BREAKDOWNS = {
    "ca": _numbered_columns("ca", 3),  # age
    "ce": _numbered_columns("ce", 3),  # earnings
    "cns": _numbered_columns("cns", 20),  # industry
    "cr": (*_numbered_columns("cr", 5), "cr07"),  # race
    "ct": _numbered_columns("ct", 2),  # ethnicity
    "cd": _numbered_columns("cd", 4),  # education (older workers only)
    "cs": _numbered_columns("cs", 2),  # sex
}
FIRM_BREAKDOWNS = {
    "cfa": _numbered_columns("cfa", 5),  # age of private firms
    "cfs": _numbered_columns("cfs", 5),  # size of private firms
}
INDUSTRIES = WORKER_BREAKDOWNS["cns"]
FLOW_COUNTS = sum(FLOW_BREAKDOWNS.values(), ("s000",))
RESIDENCE_COUNTS = sum(WORKER_BREAKDOWNS.values(), ("c000",))
WORKPLACE_COUNTS = sum(FIRM_BREAKDOWNS.values(), RESIDENCE_COUNTS)

# Valid file name components: workforce segment, job type and, for flow files, the part.
SEGMENTS = (
    "S000",
    "SA01",
    "SA02",
    "SA03",
    "SE01",
    "SE02",
    "SE03",
    "SI01",
    "SI02",
    "SI03",
)
JOB_TYPES = range(6)
FLOW_PARTS = ("main", "aux")


@dataclass(frozen=True)
class Field:
    """A CSV field: an 'integer', a 'code' of `limit` digits or 'text' of up to `limit` characters."""

    name: str
    kind: str = "integer"
    limit: int = 0

    @property
    def ddl(self) -> str:
        return f"{self.name} {'int' if self.kind == 'integer' else 'string'}"


@dataclass(frozen=True)
class Family:
    """The naming convention, schema and target table for one type of source file.

    With `variants`, files are named `ST_family_VARIANT_JT0n_YYYY.csv` and the `tags` columns are
    derived from the file name. Otherwise files are named `ST_family.csv`.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    variants: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()

    @property
    def has_text(self) -> bool:
        return any(field.kind == "text" for field in self.fields)

    @property
    def ddl(self) -> str:
        tag_ddls = [f"{tag} {'string' if tag == 'seg' else 'int'}" for tag in self.tags]
        return ", ".join([field.ddl for field in self.fields] + tag_ddls)


def _integer_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


def _text_field(name: str, limit: int = 100) -> Field:
    return Field(name, "text", limit)


def _code_field(name: str, digits: int = BLOCK_DIGITS) -> Field:
    return Field(name, "code", digits)


def _survey_family(name: str, code_col: str, *count_cols: str) -> Family:
    return Family(
        name,
        name,
        (
            _code_field(code_col, GROUP_DIGITS),
            _text_field("label"),
            *_integer_fields(*count_cols),
        ),
    )


# The areas that contain a block, in CSV column order. Each code column is followed by the area's name.
_ENCLOSING_AREAS = (
    Field("cty"),
    _code_field("trct", TRACT_DIGITS),
    _code_field("bgrp", GROUP_DIGITS),
    *_integer_fields("cbsa", "zcta", "stplc"),
    _text_field("ctycsub"),
    *_integer_fields("stcd114", "stsldl", "stsldu", "stschool", "stsecon"),
    _text_field("trib"),
    *_integer_fields("tsub", "stanrc"),
    _text_field("mil"),
    Field("stwib"),
)
SLICE_TAGS = ("year", "jt", "seg")

OD = Family(
    "od",
    "od",
    (
        _code_field("h_geocode"),
        _code_field("w_geocode"),
        *_integer_fields(*FLOW_COUNTS, "createdate"),
    ),
    FLOW_PARTS,
    (*SLICE_TAGS, "job_type"),
)
RAC = Family(
    "rac",
    "rac",
    (_code_field("h_geocode"), *_integer_fields(*RESIDENCE_COUNTS, "createdate")),
    SEGMENTS,
    SLICE_TAGS,
)
WAC = Family(
    "wac",
    "wac",
    (_code_field("w_geocode"), *_integer_fields(*WORKPLACE_COUNTS, "createdate")),
    SEGMENTS,
    SLICE_TAGS,
)
CROSSWALK = Family(
    "xwalk",
    "crosswalk",
    (
        _code_field("tabblk2010"),
        Field("st"),
        _text_field("stusps", 2),
        _text_field("stname"),
        *(
            field
            for area in _ENCLOSING_AREAS
            for field in (area, _text_field(f"{area.name}name"))
        ),
        Field("createdate"),
    ),
)
ACS_POPULATION = _survey_family("acs_population", "acs_geoid", "pop_tot", "moe")
ACS_WORKERS = _survey_family(
    "acs_workers", "acs_geoid", "worker_total", "imputed", "not_imputed"
)
DECENNIAL_POPULATION = _survey_family(
    "decennial_population", "census_geoid", "total_pop"
)

YEARLY_FAMILIES = (OD, RAC, WAC)
FAMILIES = (
    *YEARLY_FAMILIES,
    CROSSWALK,
    ACS_POPULATION,
    ACS_WORKERS,
    DECENNIAL_POPULATION,
)
