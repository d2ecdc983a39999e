"""Data quality checks for the network's messages, coverage and sensor channels."""

from airgauge.quality.accuracy import analyzer_agreement
from airgauge.quality.channels import spike_outliers, stuck_channels
from airgauge.quality.clocks import device_clock_offsets
from airgauge.quality.coverage import (
    registry_reconcile,
    reporting_gaps,
    station_completeness,
)
from airgauge.quality.messages import (
    delivery_delay,
    hub_throughput,
    payload_key_audit,
    zero_fill_bias,
)
from airgauge.quality.validation import validated_history

__all__ = [
    "analyzer_agreement",
    "delivery_delay",
    "device_clock_offsets",
    "hub_throughput",
    "payload_key_audit",
    "registry_reconcile",
    "reporting_gaps",
    "spike_outliers",
    "station_completeness",
    "stuck_channels",
    "validated_history",
    "zero_fill_bias",
]
