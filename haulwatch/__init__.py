"""Truck fleet telemetry on PySpark: speeds, alerts, search documents and reports."""

from haulwatch.session import build_session
from haulwatch.settings import AlertLimits, Endpoint, Settings

__all__ = ["AlertLimits", "Endpoint", "Settings", "build_session"]
