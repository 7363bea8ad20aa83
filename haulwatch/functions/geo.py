"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column, clamp

EARTH_RADIUS_KM = 6371
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
# Latitude limit of the Web Mercator projection.
MAP_EDGE_LAT = 85.06


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude are in range. NaN is invalid."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def haversine_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(as_column(to_lat) - as_column(from_lat)) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(to_lon) - as_column(from_lon)) / 2)
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    half_chord = F.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    # For antipodal points, floating-point error can push the sine above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z, avoiding edge cases at the poles and antimeridian."""
    lat, lon = F.radians(lat), F.radians(lon)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat)
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        EARTH_RADIUS_KM * F.sin(lat),
    )


def degrees_east(from_lon: ColumnOrName, to_lon: ColumnOrName) -> Column:
    """Return the signed longitude difference, wrapped to ``[-180, 180)``."""
    return F.pmod(as_column(to_lon) - as_column(from_lon) + 180, F.lit(360)) - 180


def map_tile(lat: ColumnOrName, lon: ColumnOrName, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing a point."""
    tiles_per_axis = 2**zoom
    northing = F.asinh(F.tan(F.radians(clamp(lat, -MAP_EDGE_LAT, MAP_EDGE_LAT))))
    x = F.floor((as_column(lon) + 180) / 360 * tiles_per_axis)
    y = F.floor((1 - northing / math.pi) / 2 * tiles_per_axis)
    return clamp(x, 0, tiles_per_axis - 1).cast("int"), clamp(
        y, 0, tiles_per_axis - 1
    ).cast("int")
