"""Column -> Column building blocks."""

from postalytics.functions.geo import (
    decimal_or_null,
    gps_text_distance,
    haversine_km,
    latitude,
    longitude,
    planar_distance,
)
from postalytics.functions.postal import (
    CORRECTED_CORSICA_RANGES,
    DEFAULT_CORSICA_RANGES,
    department,
    fold_corsica,
    postal_number,
    repaired_postal_code,
    trimmed,
    zip_to_postal_code,
)

__all__ = [
    "CORRECTED_CORSICA_RANGES",
    "DEFAULT_CORSICA_RANGES",
    "decimal_or_null",
    "department",
    "fold_corsica",
    "gps_text_distance",
    "haversine_km",
    "latitude",
    "longitude",
    "planar_distance",
    "postal_number",
    "repaired_postal_code",
    "trimmed",
    "zip_to_postal_code",
]
