"""Tests for zone cover outlines and path tiling."""

import json
import math
import random
from itertools import pairwise

import numpy as np
import pytest

from haulwatch.jobs.maps import export_outlines
from tests.support import at, records, rows

CELLS_SCHEMA = "cell long, layer string, zone_id long, zone string"
NEIGHBOUR_OFFSETS = [(1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1)]


def find_connected_components(cells):
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for q, r in component:
            neighbours = {(q + dq, r + dr) for dq, dr in NEIGHBOUR_OFFSETS} & unvisited
            unvisited -= neighbours
            component += neighbours
        yield set(component)


def winding_numbers(ring, points) -> np.ndarray:
    offsets = (
        np.array([complex(*vertex) for vertex in ring]) - np.array(points)[:, None]
    )
    return np.rint(
        np.angle(offsets / np.roll(offsets, 1, axis=1)).sum(axis=1) / math.tau
    )


def test_outlines_are_exported_as_closed_polygons(fleet, tmp_path):
    export_outlines(fleet.places.filter("zone_id = 6"), tmp_path)
    export_outlines(fleet.places.filter("zone_id IN (11, 12)"), tmp_path)
    files = (tmp_path / "cover_outlines.geojsonl").glob("*.json")
    [feature] = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert feature["properties"]["layer"] == "restricted"
    assert feature["properties"]["zones"] == ["park", "école: yard"]
    [ring] = feature["geometry"]["coordinates"]
    assert feature["geometry"]["type"] == "Polygon" and ring[0] == ring[-1]
    assert list(winding_numbers(ring[1:], [2.36 + 48.79j])) == [1]
