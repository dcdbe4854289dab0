"""Read and write map layers as newline-delimited GeoJSON, which supports parallel I/O."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.sources.folders import join_path
from haulwatch.sources.tables import replacing_writer


def write_points(df: DataFrame, folder: str, name: str) -> str:
    """Write a Point at each row's ``lat`` and ``lon``; other columns become properties."""
    return _write_features(df, "Point", "array(lon, lat)", {"lat", "lon"}, folder, name)


def write_lines(df: DataFrame, folder: str, name: str, wrap: bool = False) -> str:
    """Write a LineString through each row's ``points``; other columns become properties.

    With ``wrap``, segments take the shorter path around the globe, and each row is written as a
    MultiLineString split at every antimeridian crossing.
    """
    if wrap:
        return _write_features(
            df, "MultiLineString", _split_at_antimeridian(), {"points"}, folder, name
        )
    return _write_features(
        df, "LineString", _line_coordinates("points"), {"points"}, folder, name
    )


def write_polygons(df: DataFrame, folder: str, name: str) -> str:
    """Close each row's ``rings`` and write them as a Polygon; other columns become properties."""
    closed_ring = "transform(array_append(ring, ring[0]), corner -> array(corner.lon, corner.lat))"
    coordinates = f"transform(rings, ring -> {closed_ring})"
    return _write_features(df, "Polygon", coordinates, {"rings"}, folder, name)


def read_properties(
    spark: SparkSession, path: str, properties_schema: str
) -> DataFrame:
    """Read the declared properties of each feature, without its geometry."""
    return spark.read.json(
        path, schema=f"properties struct<{properties_schema}>"
    ).select("properties.*")


def read_lines(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read the declared properties of each LineString, followed by a ``points`` column."""
    points = "transform(geometry.coordinates, c -> struct(c[1] AS latitude, c[0] AS longitude))"
    schema = f"geometry struct<coordinates array<array<double>>>, properties struct<{properties_schema}>"
    return spark.read.json(path, schema=schema).select(
        "properties.*", *aliased_columns(points=points)
    )


def _line_coordinates(points: Sql) -> Sql:
    return f"transform({points}, point -> array(point.longitude, point.latitude))"


def _split_at_antimeridian() -> Sql:
    """Build SQL that splits ``points`` at the antimeridian, extending each part to the crossing."""

    def interpolate_crossing(index: Sql, neighbor_index: Sql) -> Sql:
        lon_offset, neighbor_offset = (
            f"(180 - abs(points[{i}].longitude))" for i in (index, neighbor_index)
        )
        lat_delta = f"(points[{neighbor_index}].latitude - points[{index}].latitude)"
        lat = f"points[{index}].latitude + {lat_delta} * nvl(try_divide({lon_offset}, {lon_offset} + {neighbor_offset}), 0.5D)"
        return f"array(array(180 * signum(points[{index}].longitude), {lat}))"

    split_indices = """filter(sequence(0, size(points)), i -> if(i IN (0, size(points)), true,
        abs(points[i].longitude - points[i - 1].longitude) > 180))"""
    line_part = f"""concat(
        if(head > 0, {interpolate_crossing("head", "head - 1")}, array()),
        {_line_coordinates("slice(points, head + 1, stop - head)")},
        if(stop < size(points), {interpolate_crossing("stop - 1", "stop")}, array()))"""
    part_bounds = "slice(cuts, 1, size(cuts) - 1), slice(cuts, 2, size(cuts) - 1)"
    return f"transform(array({split_indices}), cuts -> zip_with({part_bounds}, (head, stop) -> {line_part}))[0]"


def _write_features(
    df: DataFrame,
    geometry_type: str,
    coordinates: Sql,
    geometry_columns: set[str],
    folder: str,
    name: str,
) -> str:
    path = join_path(folder, f"{name}.geojsonl")
    features_df = df.select(
        *aliased_columns(
            type="'Feature'",
            geometry=f"struct('{geometry_type}' AS type, {coordinates} AS coordinates)",
            properties=struct(*(c for c in df.columns if c not in geometry_columns)),
        )
    )
    replacing_writer(features_df).json(path)
    return path
