"""Parse hex-encoded well-known binary (WKB), the default geometry export format of spatial databases.

Supports extended and ISO type codes in either byte order, using only built-in functions.
Arguments are column names or SQL expressions. Internal offsets into `bytes` are zero-based and null past its end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.functions.shapes import SITE_KIND, ZONE_KIND

# Geometry types in type code order (starting at 1), and the extended WKB flag bits.
_KINDS = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
_HAS_Z = 0x80000000
_HAS_M = 0x40000000
_HAS_SRID = 0x20000000

_HEADER_BYTES = 5
_WORD_BYTES = 4
_NUMBER_BYTES = 8
_VERTEX_BYTES = 16


def parse_shape(text: str, srid: int | None = None) -> Column:
    """Parse hex WKB into a zone geometry, using `srid` as the default SRID. Malformed input returns null.

    `polygons` is populated only for 2D multipolygons. For other geometry types, only the header is read.
    """
    vertex = _read_doubles(f"start + {_WORD_BYTES} + {_VERTEX_BYTES} * place", "xy")
    ring = f"transform({_placeholder_array('start', _VERTEX_BYTES)}, (item, place) -> struct({vertex}))"
    polygon = f"transform(slice(starts, 1, size(starts) - 1), start -> {ring})"
    polygons = f"transform(slice(layout, 2, size(layout)), starts -> {polygon})"
    validated_shape = f"IF({_last(_last('layout'))} = length(bytes), struct(kind, srid, {polygons} AS polygons), NULL)"
    zone = _let(validated_shape, layout=_polygon_offsets("body"))
    return _with_header(
        text,
        srid,
        f"IF(kind = '{ZONE_KIND}', {zone}, struct(kind, srid, NULL AS polygons))",
    )


def parse_point(text: str, srid: int | None = None) -> Column:
    """Parse hex WKB into a site point, handling `srid` and malformed input like `parse_shape`. NaN becomes null."""
    fields = ", ".join(f"nanvl(point.{axis}, NULL) AS {axis}" for axis in "xyzm")
    coords = f"IF(kind = '{SITE_KIND}', struct({_read_doubles('body', 'xyzm')}), NULL)"
    point = _let(f"struct(kind, srid, {fields})", point=coords)
    has_valid_length = (
        f"kind != '{SITE_KIND}' OR body + {4 * _NUMBER_BYTES} = length(bytes)"
    )
    return _with_header(text, srid, f"IF({has_valid_length}, {point}, NULL)")


def _with_header(text: str, default_srid: int | None, result: str) -> Column:
    """Decode the header and evaluate `result` with `bytes`, `kind`, `srid` and the `body` offset in scope."""
    hex_digits = rf"nullif(regexp_extract({text}, r'^\s*+(?:\\x)?+(0[01](?:\p{{XDigit}}{{2}}){{8,}}+)\s*+\z'), '')"
    iso_code = f"(code & {_HAS_SRID - 1})"
    has_srid = f"(code & {_HAS_SRID}) != 0"
    dimension_code = f"int({iso_code} div 1000) + int((code & {_HAS_Z}) != 0) + 2 * int((code & {_HAS_M}) != 0)"
    kind = f"get(array{_KINDS}, int({iso_code} % 1000) - 1) || get(array('', 'Z', 'M', 'ZM'), {dimension_code})"
    default = "NULL" if default_srid is None else int(default_srid)
    decoded = _let(
        f"IF(kind IS NULL, NULL, {result})",
        little_endian="substring(bytes, 1, 1) = X'01'",
        code=_read_integer("1"),
        kind=kind,
        srid=f"IF({has_srid}, try_cast({_read_integer(str(_HEADER_BYTES))} AS int), {default})",
        body=f"{_HEADER_BYTES} + IF({has_srid}, {_WORD_BYTES}, 0)",
    )
    return F.expr(_let(decoded, bytes=f"unhex({hex_digits})"))


def _polygon_offsets(at: str) -> str:
    """Return SQL for byte offsets: one header entry, then each polygon's ring start offsets and end offset."""
    start = _last(_last("found"))
    is_2d_polygon = f"substring(bytes, {start} + 1, {_HEADER_BYTES}) = IF(little_endian, X'0103000000', X'0000000003')"
    ring_end = f"{_last('rings')} + {_WORD_BYTES} + {_VERTEX_BYTES} * {_read_count(_last('rings'), _VERTEX_BYTES)}"
    rings = f"""aggregate({_placeholder_array(f"{start} + {_HEADER_BYTES}", _WORD_BYTES)},
        array({start} + {_HEADER_BYTES + _WORD_BYTES}), (rings, item) -> array_append(rings, {ring_end}))"""
    return f"""aggregate({_placeholder_array(at, _HEADER_BYTES + _WORD_BYTES)}, array(array({at} + {_WORD_BYTES})),
        (found, item) -> array_append(found, IF({is_2d_polygon}, {rings}, NULL)))"""


def _placeholder_array(at: str, min_item_bytes: int) -> str:
    return f"array_repeat(0, {_read_count(at, min_item_bytes)})"


def _read_count(at: str, min_item_bytes: int) -> str:
    """Read an item count, or null if the items exceed the remaining bytes, so a corrupt count allocates no memory."""
    return f"IF({at} + {_WORD_BYTES} + {_read_integer(at)} * {min_item_bytes} <= length(bytes), int({_read_integer(at)}), NULL)"


def _read_doubles(at: str, names: str) -> str:
    """Decode consecutive doubles. This is lossless, as an integer mantissa times a power of two is exact."""
    exponent = "(shiftright(bits, 52) & 2047)"
    fraction = f"(bits & {2**52 - 1})"
    magnitude = f"({fraction} + IF({exponent} = 0, 0, {2**52})) * pow(2, greatest({exponent}, 1) - 1075)"
    number = f"IF({exponent} = 2047 AND {fraction} > 0, double('NaN'), IF(bits < 0, -1d, 1d) * {magnitude})"
    bit_patterns = (
        _read_integer(f"{at} + {_NUMBER_BYTES * i}", _NUMBER_BYTES)
        for i in range(len(names))
    )
    return ", ".join(
        f"{_let(number, bits=bits)} AS {name}"
        for name, bits in zip(names, bit_patterns)
    )


def _read_integer(at: str, width: int = _WORD_BYTES) -> str:
    reversed_bytes = ", ".join(
        f"substring(bytes, {at} + {i}, 1)" for i in range(width, 0, -1)
    )
    return f"bigint(conv(hex(IF(little_endian, concat({reversed_bytes}), substring(bytes, {at} + 1, {width}))), 16, -10))"


def _last(items: str) -> str:
    return f"element_at({items}, -1)"


def _let(result: str, **bindings: str) -> str:
    """Wrap `result` in SQL let-bindings. Each value is evaluated once and is also visible to later bindings."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
