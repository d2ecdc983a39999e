"""Compact approximations of large datasets: sketches, samples and downsampled series."""

from airgauge.sketches.sampling import station_day_sample
from airgauge.sketches.thinning import series_compression

__all__ = [
    "series_compression",
    "station_day_sample",
]
