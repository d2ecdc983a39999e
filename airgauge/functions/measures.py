"""The six measures in a reading and their valid ranges."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgauge.functions.columns import ColumnOrName, as_column, clip

# Maps each measure name (also its key in the message body) to its column in the readings table.
POLLUTANTS = {"CO": "data_co", "O3": "data_o3", "NO2": "data_no2", "SO2": "data_so2"}
MEASURES = {**POLLUTANTS, "humidity": "humidity", "temperature": "temp"}


@dataclass(frozen=True)
class MeasurementLimits:
    """The inclusive range that the instruments can report for each measure."""

    ranges: Mapping[str, tuple[float, float]]

    def within(self, measure: str, value: ColumnOrName) -> Column:
        """Check whether ``value`` is within the measure's range."""
        return as_column(value).between(*map(float, self.ranges[measure]))

    def valid(self, measure: str) -> Column:
        """Return the measure's value, or null if it is out of range or 0 (the ingest sentinel for missing data)."""
        value = F.col(MEASURES[measure])
        return F.when((value != 0) & self.within(measure, value), value)

    def clip(self, measure: str, value: ColumnOrName) -> Column:
        """Clamp ``value`` to the measure's range."""
        return clip(value, *map(float, self.ranges[measure]))
