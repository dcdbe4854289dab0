"""Explainable anomaly detection and movement analytics for truck telemetry, on Spark."""

from haulwatch.functions.hexgrid import HexGrid
from haulwatch.functions.worldgrid import WorldGrid
from haulwatch.rules import Rules

__all__ = ["HexGrid", "Rules", "WorldGrid"]
