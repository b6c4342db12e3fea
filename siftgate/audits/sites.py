"""Geospatial audits of project site locations."""

from pyspark.sql import DataFrame, SparkSession

from siftgate.audits.common import current
from siftgate.entities import PROJECT
from siftgate.functions.geometry import parse_source_coordinates, source_point
from siftgate.functions.text import is_blank
from siftgate.operators.proximity import neighbours_within
from siftgate.sources.warehouse import Warehouse

# Service area bounding box in degrees (inclusive).
SERVICE_LATITUDES = (5, 21)
SERVICE_LONGITUDES = (97, 106)


def site_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each project's site as ok, missing, malformed, swapped or outside the service area.

    Swapped latitude and longitude are corrected in the output.
    """
    sites = _load_current_sites(spark, data_dir).selectExpr(
        "projectid",
        f"{is_blank('sitelocation')} AS blank",
        f"{parse_source_coordinates('sitelocation')} AS site",
    )
    finding = f"""CASE WHEN blank IS NOT FALSE THEN 'missing'
                       WHEN site IS NULL THEN 'malformed'
                       WHEN {_in_service_area("site.lat", "site.lon")} THEN 'ok'
                       WHEN {_in_service_area("site.lon", "site.lat")} THEN 'swapped'
                       ELSE 'outside' END"""
    return sites.selectExpr("*", f"{finding} AS finding").selectExpr(
        "projectid",
        "finding",
        "IF(finding = 'swapped', site.lon, site.lat) AS lat",
        "IF(finding = 'swapped', site.lat, site.lon) AS lon",
    )


def nearby_project_sites(
    spark: SparkSession, data_dir: str, radius_metres: float = 100.0
) -> DataFrame:
    """Find projects within `radius_metres` of another project, which may indicate a duplicate registration.

    The coordinates (0, 0) are a placeholder for an unknown site and are excluded.
    """
    # Use a generator to block predicate pushdown; a plain projection would repeat the decoding in the filter.
    coordinates = f"inline(array({source_point('sitelocation')}))"
    points = _load_current_sites(spark, data_dir).selectExpr(
        "projectid AS id", coordinates
    )
    return neighbours_within(
        points.filter("lat <> 0 OR lon <> 0"), radius_metres
    ).withColumnRenamed("id", "projectid")


def _load_current_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(Warehouse.from_parquet(spark, data_dir), PROJECT, ["sitelocation"])


def _in_service_area(lat: str, lon: str) -> str:
    bounds = ((lat, SERVICE_LATITUDES), (lon, SERVICE_LONGITUDES))
    return " AND ".join(
        f"{value} BETWEEN {low} AND {high}" for value, (low, high) in bounds
    )
