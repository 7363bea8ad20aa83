"""Vectorized spherical geometry. Angular distances are in radians, coordinates in degrees."""

import numpy as np


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates to (x, y, z) rows on the unit sphere."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def chord_length(angle: float) -> float:
    """Return the Euclidean distance between two unit vectors separated by ``angle``."""
    return float(2 * np.sin(angle / 2))
