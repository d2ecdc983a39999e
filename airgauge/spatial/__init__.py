"""Spatial analysis jobs based on the distance between stations."""

from airgauge.spatial.calibration_chains import analyzer_hops
from airgauge.spatial.events import pollution_events
from airgauge.spatial.map_grid import aqi_map_grid
from airgauge.spatial.neighbor_series import neighbor_correlation

__all__ = [
    "analyzer_hops",
    "aqi_map_grid",
    "neighbor_correlation",
    "pollution_events",
]
