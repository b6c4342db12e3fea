"""Expressions for hex-encoded points in the source system's format and standard WKB."""

from siftgate.functions.sqltext import literal, nest_bindings
from siftgate.functions.text import trim_whitespace

EARTH_RADIUS_METRES = 6_371_000.0

# Hex headers: SRID 4326, the source system's point (latitude first) and an EWKB point (longitude first).
SRID_HEADER = "e6100000"
SOURCE_POINT_HEADER = "e6100000010c"
EWKB_POINT_HEADER = "0101000020e6100000"

_SOURCE_POINT = literal(rf"\A{SOURCE_POINT_HEADER}[0-9a-f]{{32}}\z")
_WKB_POINT = literal(
    r"\A(0x)?(0101000000|0000000001|(0101000020|0020000001)[0-9a-f]{8})[0-9a-f]{32}\z"
)
_VALID_COORDINATES = "abs(_lat) <= 90 AND abs(_lon) <= 180"


def normalized_hex(value: str) -> str:
    """Lowercase a hex string and remove any '0x' and a leading SRID, without trimming or validating it."""
    return f"regexp_replace(replace(lower({value}), '0x', ''), '^{SRID_HEADER}', '')"


def parse_source_coordinates(value: str) -> str:
    """Parse a source-format point with finite coordinates into `struct<lat, lon, ewkb>`, without a range check."""
    return source_point(value, "_lat IS NOT NULL AND _lon IS NOT NULL")


def source_point(value: str, accepted: str = _VALID_COORDINATES) -> str:
    """Parse a source-format point into `struct<lat, lon, ewkb>`; null if malformed or, by default, out of range."""
    return f"CASE WHEN {value} IS NOT NULL THEN {nest_bindings(source_point_steps(value, accepted))} END"


def source_point_steps(
    value: str, accepted: str = _VALID_COORDINATES
) -> dict[str, str]:
    """Build the chained expressions that compute `source_point`."""
    lat = "substr(_digits, 13, 16)"
    lon = "substr(_digits, 29, 16)"
    point = f"named_struct('lat', _lat, 'lon', _lon, 'ewkb', concat('{EWKB_POINT_HEADER}', {lon}, {lat}))"
    return {
        "_hex": f"replace(lower({trim_whitespace(value)}), '0x', '')",
        "_digits": f"CASE WHEN _hex RLIKE {_SOURCE_POINT} THEN _hex END",
        **_decode_double_steps("_lat", lat),
        **_decode_double_steps("_lon", lon),
        "_point": f"CASE WHEN {accepted} THEN {point} END",
    }


def wkb_point_steps(value: str) -> dict[str, str]:
    """Build expressions that parse a finite 2D WKB or EWKB point (either byte order) to `struct<x, y>`, else null."""
    is_little_endian = "startswith(_digits, '01') OR startswith(_digits, '0x01')"
    return {
        "_hex": f"lower({trim_whitespace(value)})",
        "_digits": f"CASE WHEN _hex RLIKE {_WKB_POINT} THEN _hex END",
        **_decode_double_steps("_x", "substr(_digits, -32, 16)", is_little_endian),
        **_decode_double_steps("_y", "substr(_digits, -16, 16)", is_little_endian),
        "_point": "CASE WHEN _x IS NOT NULL AND _y IS NOT NULL THEN named_struct('x', _x, 'y', _y) END",
    }


def great_circle_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the haversine distance in metres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_METRES}D * asin(least(1D, sqrt({haversine}))))"


def _decode_double_steps(
    name: str, digits: str, is_little_endian: str = "true"
) -> dict[str, str]:
    """Build expressions that losslessly decode 16 hex digits as an IEEE 754 double; null for NaN and infinity."""
    raw = f"{name}_read"
    bits = f"{name}_bits"
    nibble_mask = f"{0x0F0F0F0F0F0F0F0F}L"
    # Reversing the hex string reverses the byte order but also swaps each byte's nibbles, so swap them back.
    swapped = (
        f"shiftleft({raw} & {nibble_mask}, 4) | (shiftright({raw}, 4) & {nibble_mask})"
    )
    exponent = f"(shiftright({bits}, 52) & 2047)"
    significand = f"(({bits} & {2**52 - 1}L) + IF({exponent} = 0, 0L, {2**52}L))"
    value = f"IF({bits} < 0, -1D, 1D) * {significand} * pow(2, greatest({exponent}, 1) - 1075)"
    return {
        raw: f"CAST(conv(IF({is_little_endian}, reverse({digits}), {digits}), 16, -10) AS BIGINT)",
        bits: f"IF({is_little_endian}, {swapped}, {raw})",
        name: f"CASE WHEN {exponent} < 2047 THEN {value} END",
    }
