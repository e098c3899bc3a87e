"""Convex hull pruning preserves Douglas-Peucker results and keeps simplification fast on repeating routes."""

import numpy as np
import pytest

from wakeline.operators import polylines


def simulate_laps(count, drift=0.0, noise=0.0):
    """Generate x and y coordinates for a repeating oval route with 50 fixes per lap."""
    steps = np.arange(count)
    rng = np.random.default_rng(1)
    angle = 2 * np.pi * (steps % 50) / 50
    radius = 0.1 + drift * steps
    return radius * np.cos(angle) + rng.normal(0, noise, count), 0.3 * radius * np.sin(
        angle
    )


def kept(x, y):
    return polylines.douglas_peucker_mask(
        x, y, np.array([0]), np.array([len(x) - 1]), 0.002
    )


@pytest.mark.parametrize(
    "shape", [{}, {"drift": 1e-6}, {"drift": -1e-6}, {"noise": 1e-3}]
)
def test_hull_pruning_matches_full_scan(monkeypatch, shape):
    x, y = simulate_laps(6_007, **shape)
    monkeypatch.setattr(polylines, "PEELED_DEPTH", -1)
    full_scan_mask = kept(x, y)
    monkeypatch.setattr(polylines, "PEELED_DEPTH", 1)
    monkeypatch.setattr(polylines, "PEELED_POINTS", 3)
    assert (kept(x, y) == full_scan_mask).all()


def test_distance_computations_scale_linearly_on_repeating_route(monkeypatch):
    original_distances = polylines._distances
    point_counts = []

    def spy_distances(x, y, points, start, end):
        point_counts.append(len(points))
        return original_distances(x, y, points, start, end)

    monkeypatch.setattr(polylines, "_distances", spy_distances)
    assert kept(*simulate_laps(500_000)).sum() > 40_000
    assert sum(point_counts) < 100 * 500_000
