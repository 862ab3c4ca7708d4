"""Cleaning, enrichment and analytics for taxi-trip data on Apache Spark."""

from fareline.rules import CleaningRules
from fareline.session import build_session

__all__ = ["CleaningRules", "build_session"]
