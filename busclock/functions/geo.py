"""Great-circle geometry as Spark column expressions (JVM-side, codegen friendly)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance in the library.
EARTH_RADIUS_KM = 6371.0


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    2 R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2))), with the
    asin argument clamped to 1 so rounding can never produce NaN.
    """
    la1, lo1, la2, lo2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    s_lat = F.sin((la2 - la1) / 2)
    s_lon = F.sin((lo2 - lo1) / 2)
    a = s_lat * s_lat + F.cos(la1) * F.cos(la2) * (s_lon * s_lon)
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.asin(root))


def haversine_km_prepared(rlat1, rlon1, cos1, rlat2, rlon2, cos2) -> Column:
    """Haversine km from coordinates already in radians with their latitude cosines.

    Performs the same floating-point operations as :func:`haversine_km`, so
    both give identical results; used where one side is compared with many.
    """
    s_lat = F.sin((rlat2 - rlat1) / 2)
    s_lon = F.sin((rlon2 - rlon1) / 2)
    a = s_lat * s_lat + cos1 * cos2 * (s_lon * s_lon)
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.asin(root))


def round_km(km) -> Column:
    """Round kilometres to whole metres, halves to even (x*1000 rinted, /1000)."""
    return F.rint(_c(km) * 1000.0) / 1000.0


def unit_xyz_km(lat, lon):
    """Cartesian coordinates (km) of a point on the sphere; chords never exceed arcs."""
    la, lo = F.radians(_c(lat)), F.radians(_c(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return (r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la))
