"""Table maintenance jobs. Each is safe to rerun or interrupt."""

from airgauge.maintenance.feed import station_feed_export
from airgauge.maintenance.readings_table import readings_merge, readings_retention
from airgauge.maintenance.rebuild import readings_rebuild
from airgauge.maintenance.rescore import late_arrival_rescore
from airgauge.maintenance.salvage import salvaged_readings
from airgauge.maintenance.scores_table import (
    scores_compact,
    scores_reconcile,
    scores_upsert,
)

__all__ = [
    "late_arrival_rescore",
    "readings_merge",
    "readings_rebuild",
    "readings_retention",
    "salvaged_readings",
    "scores_compact",
    "scores_reconcile",
    "scores_upsert",
    "station_feed_export",
]
