"""Converts columns of WKB points to WKT."""

from pyspark.sql import DataFrame

from siftgate.functions.geometry import wkb_point_steps
from siftgate.functions.sqltext import literal, quoted
from siftgate.functions.text import is_blank
from siftgate.operators.frames import with_chained_expressions


def points_to_wkt(df: DataFrame, column: str, *, strict: bool = False) -> DataFrame:
    """Parse a column of hex-encoded WKB points and add `x`, `y` and `wkt` columns.

    Blank values produce nulls. Other non-point values also produce nulls, or fail the job if `strict` is set.
    """
    value = quoted(column)
    steps = wkb_point_steps(value)
    if strict:
        error_expr = (
            f"raise_error(concat({literal(f'{column} is not a WKB point: ')}, {value}))"
        )
        steps["_checked"] = (
            f"coalesce(_point, CASE WHEN NOT {is_blank(value)} THEN {error_expr} END)"
        )
    return with_chained_expressions(df, "_xy", steps).selectExpr(
        "* EXCEPT (_xy)",
        "_xy.x",
        "_xy.y",
        "concat('POINT (', _xy.x, ' ', _xy.y, ')') AS wkt",
    )
