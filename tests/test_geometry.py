"""Check that hex-encoded points decode losslessly to the original doubles. The corrupt values are synthetic."""

import math
import random
import re
import struct

import pytest

from siftgate.functions.geometry import normalized_hex, source_point
from tests.builders import source_hex, write_warehouse


def evaluate(spark, build_expr, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.selectExpr("value", build_expr("value")).collect())


def wkb_hex(x, y, byte_order="<", srid=None):
    header = (
        struct.pack(f"{byte_order}I", 1)
        if srid is None
        else struct.pack(f"{byte_order}II", 0x20000001, srid)
    )
    return (
        bytes([byte_order == "<"]) + header + struct.pack(f"{byte_order}dd", x, y)
    ).hex()


def write_sites(data_dir, sites):
    return write_warehouse(
        data_dir,
        project_history=[{"projectid": 1, "sitelocation": site} for site in sites],
    )


def test_source_points_round_trip(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    points += [(90.0, -180.0), (-0.0, 0.0), (5e-324, -2.2250738585072014e-308)]
    decoded = evaluate(spark, source_point, [source_hex(*point) for point in points])
    for lat, lon in points:
        point = decoded[source_hex(lat, lon)]
        assert source_hex(point.lat, point.lon) == source_hex(lat, lon)
        assert point.ewkb == wkb_hex(lon, lat, srid=4326)


def test_malformed_or_out_of_range_points_decode_to_null(spark):
    valid_hex = source_hex(13.75, 100.5)
    out_of_range = [
        source_hex(90.0001, 0),
        source_hex(0, -181),
        source_hex(math.nan, 0),
        source_hex(0, math.inf),
    ]
    malformed = [
        None,
        "",
        " ",
        "0x12",
        valid_hex[:-1],
        valid_hex + "00",
        valid_hex[:-1] + "g",
        wkb_hex(1, 2),
    ]
    assert set(evaluate(spark, source_point, out_of_range + malformed).values()) == {
        None
    }
    assert (
        None
        not in evaluate(
            spark,
            source_point,
            [f"\xa0{valid_hex}\n", valid_hex.lower()[2:], "0X" + valid_hex],
        ).values()
    )


def test_normalized_hex_does_not_trim_or_validate(spark):
    expected = {
        "0xE6100000AB": "ab",
        "e6100000e6100000": "e6100000",
        " 0XE6100000": " e6100000",
    }
    expected |= {"00xx": "0x", "0x": ""}
    assert evaluate(spark, normalized_hex, expected) == expected
