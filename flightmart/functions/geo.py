"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_latitude: Column,
    from_longitude: Column,
    to_latitude: Column,
    to_longitude: Column,
) -> Column:
    """Return the haversine distance for coordinates in degrees; null unless all four are finite."""
    lat1 = F.radians(from_latitude)
    lat2 = F.radians(to_latitude)
    dlon = F.radians(to_longitude) - F.radians(from_longitude)
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin(dlon / 2) ** 2
    )
    # Floating-point error can push the value just above 1 for antipodal points.
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    is_finite = haversine.isNotNull() & ~F.isnan(haversine)
    return F.when(is_finite, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))
