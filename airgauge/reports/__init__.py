"""Air-quality reports."""

from airgauge.reports.areas import area_aqi_summary, worst_stations_daily
from airgauge.reports.concentrations import (
    diurnal_profile,
    exceedance_summary,
    measure_correlations,
    pollutant_percentiles,
)
from airgauge.reports.sensors import (
    aqi_range_hours,
    band_revision_impact,
    daily_station_aqi,
    eight_hour_aqi,
    pollution_episodes,
)
from airgauge.reports.series import hourly_gap_fill

__all__ = [
    "aqi_range_hours",
    "area_aqi_summary",
    "band_revision_impact",
    "daily_station_aqi",
    "diurnal_profile",
    "eight_hour_aqi",
    "exceedance_summary",
    "hourly_gap_fill",
    "measure_correlations",
    "pollutant_percentiles",
    "pollution_episodes",
    "worst_stations_daily",
]
