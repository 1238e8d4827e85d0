"""Parse and serialise extended well-known text (EWKT) using only built-in functions.

Arguments are column names or SQL expressions. The parsers expect the output of `normalise_text` and
reference it several times, so store it in its own column first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.functions.shapes import SITE_KIND, ZONE_KIND


def _list_pattern(item: str) -> str:
    # Java matches possessive groups iteratively; a regular group would overflow the stack on a long ring.
    return rf"(?:EMPTY|\((?:{item}(?:,(?!\))|(?=\))))++\))"


def _tagged_pattern(name: str, body: str) -> str:
    return rf"{name} ?+(?:ZM|Z|M)?+ ?+(?:{body})"


_NUMBER = r"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:E[+-]?+\d++)?+|NAN|INF(?:INITY)?+)"
_POSITION = rf"{_NUMBER}(?: {_NUMBER}){{1,3}}+"
_LINE = _list_pattern(_POSITION)
_SIMPLE = "|".join(
    [
        _tagged_pattern("POINT", rf"EMPTY|\({_POSITION}\)"),
        _tagged_pattern("(?:LINESTRING|MULTIPOINT)", _LINE),
        _tagged_pattern("(?:POLYGON|MULTILINESTRING|MULTIPOINT)", _list_pattern(_LINE)),
        _tagged_pattern("MULTIPOLYGON", _list_pattern(_list_pattern(_LINE))),
    ]
)
_SRID = r"^(?:SRID=([+-]?+\d++);)?+"
_GEOMETRY = rf"{_SRID}(?:{_SIMPLE}|{_tagged_pattern('GEOMETRYCOLLECTION', _list_pattern(f'(?:{_SIMPLE})'))})\z"


def normalise_text(text: str) -> Column:
    """Uppercase WKT and strip redundant whitespace, converting GeoJSON to WKT first. Blank text returns null."""
    text = rf"IF({text} RLIKE r'^\s*+\{{', {_from_geojson(text)}, {text})"
    collapsed = rf"regexp_replace({text}, r'\s{{2,}}+|[\t-\r]', ' ')"
    return F.expr(
        f"nullif(upper(trim(regexp_replace({collapsed}, r' (?=[(),;=])|(?<=[(),;=]) ', ''))), '')"
    )


def is_well_formed(text: str) -> Column:
    return F.expr(text).rlike(_GEOMETRY)


def parse_shape(text: str, srid: int | None = None) -> Column:
    """Parse well-formed WKT into a zone geometry, using `srid` as the default SRID.

    `polygons` is populated only for 2D multipolygons, and is an empty array if any part is EMPTY.
    """
    vertex = "struct(double(substring_index(v, ' ', 1)) AS x, double(substring_index(v, ' ', -1)) AS y)"
    body = f"substring({text}, instr({text}, '(') + 3, length({text}) - instr({text}, '(') - 5)"
    polygons = rf"""transform(split({body}, r'\)\),\(\('), polygon ->
        transform(split(polygon, r'\),\('), ring -> transform(split(ring, ','), v -> {vertex})))"""
    is_zone = f"{_parse_type(text)} = 'MULTIPOLYGON' AND NOT {text} RLIKE ' [^ ,]++ '"
    return F.expr(
        f"""CASE
        WHEN {is_zone} THEN struct(
            '{ZONE_KIND}' AS kind, {_parse_srid(text, srid)}, IF(contains({text}, 'EMPTY'), array(), {polygons}) AS polygons)
        WHEN {text} IS NOT NULL THEN struct({_parse_type(text)} AS kind, {_parse_srid(text, srid)}, NULL AS polygons) END"""
    )


def parse_point(text: str, srid: int | None = None) -> Column:
    """Parse well-formed WKT into a site point, defaulting to `srid`. 4D points may omit 'ZM'; NaN becomes null."""
    coords = rf"split(regexp_extract({text}, r'POINT[ ZM]*+\(([^()]++)\)\z'), ' ')"
    is_site = f"""({_parse_type(text)} IN ('POINT', 'POINTZM') AND size({coords}) = 4
        OR {_parse_type(text)} = 'POINTZM' AND endswith({text}, 'EMPTY'))"""
    kind = f"IF({is_site}, '{SITE_KIND}', {_parse_type(text)}) AS kind"
    fields = (
        f"nanvl(try_cast(get({coords}, {i}) AS double), NULL) AS {axis}"
        for i, axis in enumerate("xyzm")
    )
    return F.expr(
        f"IF({text} IS NULL, NULL, struct({kind}, {_parse_srid(text, srid)}, {', '.join(fields)}))"
    )


def shape_text(shape: str) -> Column:
    """Serialise a zone to EWKT, keeping defects: null parts become EMPTY, null coordinates NaN and a null SRID 0."""

    def format_list(items: str, name: str, item_expr: str) -> str:
        joined = f"array_join(transform({items}, {name} -> {item_expr}), ',')"
        return f"IF(size({items}) > 0, concat('(', {joined}, ')'), 'EMPTY')"

    ring = format_list("ring", "v", _format_position("v", "xy"))
    polygons = format_list(
        f"{shape}.polygons", "polygon", format_list("polygon", "ring", ring)
    )
    rings = format_list(f"flatten({shape}.polygons)", "ring", ring)
    bodies = {ZONE_KIND: ("MULTIPOLYGON", polygons), "Polygon": ("POLYGON", rings)}
    return _format_geometry(
        shape, bodies | {"MultiLineString": ("MULTILINESTRING", rings)}
    )


def point_text(point: str) -> Column:
    """Serialise a site point to EWKT, keeping defects as `shape_text` does."""
    tags = {SITE_KIND: "ZM", "PointZ": "Z", "PointM": "M", "Point": ""}
    bodies = {
        kind: f"concat('(', {_format_position(point, f'xy{tag.lower()}')}, ')')"
        for kind, tag in tags.items()
    }
    return _format_geometry(
        point,
        {kind: (f"POINT {tag}".strip(), bodies[kind]) for kind, tag in tags.items()},
    )


def _parse_type(text: str) -> str:
    return rf"replace(regexp_extract({text}, r'{_SRID}([A-Z ]*?)(?:\(|EMPTY)', 2), ' ')"


def _parse_srid(text: str, default: int | None) -> str:
    srid_text = f"regexp_extract({text}, r'{_SRID}')"
    return f"IF({srid_text} = '', {'NULL' if default is None else int(default)}, try_cast({srid_text} AS int)) AS srid"


def _from_geojson(text: str) -> str:
    """Convert a GeoJSON geometry to WKT by rewriting its delimiters. Other input is returned unchanged."""
    paths = ("type", "coordinates", "crs.properties.name")
    kind, coords, crs = (f"get_json_object({text}, '$.{path}')" for path in paths)
    positions = rf"regexp_replace(regexp_replace({coords}, r'(?<=\d),', ' '), r'(?<!^)\[([^\[\]]++)\]', '$1')"
    srid = rf"nvl(concat('SRID=0', regexp_extract({crs}, r'EPSG::?(\d++)'), ';'), '')"
    return f"coalesce(concat({srid}, {kind}, translate(replace({positions}, '[]', ' EMPTY'), '[]', '()')), {text})"


def _format_position(point: str, axes: str) -> str:
    return f"concat_ws(' ', {', '.join(f"coalesce(string({point}.{axis}), 'NaN')" for axis in axes)})"


def _format_geometry(geometry: str, formats: dict[str, tuple[str, str]]) -> Column:
    """Format as EWKT. Unlisted types use the first format, wrapped in a GEOMETRYCOLLECTION to keep them distinct."""
    wkt_by_kind = {
        kind: f"concat('{name} ', {body})" for kind, (name, body) in formats.items()
    }
    cases = " ".join(f"WHEN '{kind}' THEN {text}" for kind, text in wkt_by_kind.items())
    body = f"CASE {geometry}.kind {cases} ELSE concat('GEOMETRYCOLLECTION (', {next(iter(wkt_by_kind.values()))}, ')') END"
    return F.expr(
        f"IF({geometry} IS NULL, NULL, concat('SRID=', nvl({geometry}.srid, 0), ';', {body}))"
    )
