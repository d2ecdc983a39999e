"""Structured Streaming jobs that process hub messages.

Each job provides a class that can run on any live message stream, and a function taking ``(spark, data_dir)``
that replays the stored message log through it. The functions share these options:

``output``       directory for tables and checkpoints. A later call resumes from the checkpoint and processes any
                 files added to the log since the previous run.
``slices``       number of micro-batches used to replay new files.
``input_ended``  only for jobs that buffer results until their window closes. By default, pending results are flushed
                 at the end and the job is closed, so new input raises an error. Pass False if the log may still grow.
``source``       settings for a live source to read instead of the log, if the job supports it.
``target``       settings for an output directory or database table, including credentials, if the job supports it.
"""

from airgauge.streaming.alerts import stream_aqi_alerts
from airgauge.streaming.closed_windows import stream_daily_aqi, stream_final_aqi
from airgauge.streaming.ingest import (
    archive_by_date,
    ingest_quarantine,
    stream_device_time_dedup,
    stream_ingest,
)
from airgauge.streaming.live_views import (
    stream_latest_hour,
    stream_sliding_maxima,
    stream_static_join,
)
from airgauge.streaming.peaks import stream_confirmed_exceedance
from airgauge.streaming.score_changes import stream_live_score_changes
from airgauge.streaming.service import ingest_and_score_service
from airgauge.streaming.uptime import stream_uptime_sessions

__all__ = [
    "archive_by_date",
    "ingest_and_score_service",
    "ingest_quarantine",
    "stream_aqi_alerts",
    "stream_confirmed_exceedance",
    "stream_daily_aqi",
    "stream_device_time_dedup",
    "stream_final_aqi",
    "stream_ingest",
    "stream_latest_hour",
    "stream_live_score_changes",
    "stream_sliding_maxima",
    "stream_static_join",
    "stream_uptime_sessions",
]
