"""Tests for outlines, paths and tiles at the equator, at the poles and across the antimeridian."""

import json
import math
import random
from itertools import pairwise

import numpy as np
import pytest

from haulwatch import WorldGrid
from haulwatch.jobs.maps import read_manifests
from haulwatch.sources.geojson import write_lines
from tests.support import at, make_df, records, rows

GRID = WorldGrid()
EQUATOR_ROW = GRID.n_rows // 2


def find_connected_components(spans):
    """Yield sets of connected cells, given a mapping of (column, row) to (west, east) bounds."""

    def are_adjacent(cell_a, cell_b):
        overlap = min(spans[cell_a][1], spans[cell_b][1]) - max(
            spans[cell_a][0], spans[cell_b][0]
        )
        return (
            overlap == 0
            if cell_a[1] == cell_b[1]
            else abs(cell_a[1] - cell_b[1]) == 1 and overlap > 0
        )

    unvisited = set(spans)
    while unvisited:
        component = [unvisited.pop()]
        for cell in component:
            neighbours = {
                candidate for candidate in unvisited if are_adjacent(cell, candidate)
            }
            unvisited -= neighbours
            component += neighbours
        yield set(component)


def coordinates(output_dir):
    lines = (
        line
        for path in output_dir.glob("*.json")
        for line in path.read_text().splitlines()
    )
    return [json.loads(line)["geometry"]["coordinates"] for line in lines]


def test_splits_lines_at_antimeridian(spark, tmp_path):
    paths = [
        [(0, 179), (4, -177), (6, -179), (8, 179)],
        [(1, 2), (3, 4)],
        [(5, 180), (7, -180)],
    ]
    schema = "path_no int, points array<struct<latitude: double, longitude: double>>"
    write_lines(make_df(spark, enumerate(paths), schema), tmp_path, "paths", wrap=True)
    assert sorted(coordinates(tmp_path / "paths.geojsonl")) == [
        [[[2, 1], [4, 3]]],
        [
            [[179, 0], [180, 1]],
            [[-180, 1], [-177, 4], [-179, 6], [-180, 7]],
            [[180, 7], [179, 8]],
        ],
        [[[180, 5], [180, 6]], [[-180, 6], [-180, 7]]],
    ]
