"""The core batch jobs: scoring runs, the backfill, the database load and views of each stage."""

from airgauge.plans.lookups import (
    latest_reading,
    reading_scores,
    recent_history_join,
    station_last_seen,
)
from airgauge.plans.scoring_runs import aqi_backfill, hourly_rollup, processed_data
from airgauge.plans.stages import (
    aqi_range,
    aqi_scores,
    co_aqi,
    decode_readings,
    fill_missing,
    general_aqi,
    latest_hour,
    local_time,
    lookback_filter,
    no2_aqi,
    o3_aqi,
    reading_uid,
    so2_aqi,
    station_window_max,
    trailing_max,
)

__all__ = [
    "aqi_backfill",
    "aqi_range",
    "aqi_scores",
    "co_aqi",
    "decode_readings",
    "fill_missing",
    "general_aqi",
    "hourly_rollup",
    "latest_hour",
    "latest_reading",
    "local_time",
    "lookback_filter",
    "no2_aqi",
    "o3_aqi",
    "processed_data",
    "reading_scores",
    "reading_uid",
    "recent_history_join",
    "so2_aqi",
    "station_last_seen",
    "station_window_max",
    "trailing_max",
]
