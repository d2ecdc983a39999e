"""Content hashes that identify stored readings and score rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgauge.functions.clock import format_time
from airgauge.functions.columns import ColumnOrName, case_when, is_finite
from airgauge.functions.measures import MEASURES

# Timestamp format used in a reading's hash input.
READING_TIME_PATTERN = "ddMMyyyy.HHmmss"


def float_text(value: Column) -> Column:
    """Format a float in its shortest form: ``3.0``, ``4.0E-4``, ``6.902099E7``, ``Infinity``.

    Java versions before 19 print extra digits for large floats. These values are formatted with the fewest
    digits that round-trip, so hashes are stable across JVM versions.
    """
    format_cases = (
        (F.format_string(fmt, value).cast("float") == value, fmt)
        for fmt in ("%.5e", "%.6e", "%.7e")
    )
    scientific = F.printf(case_when(format_cases).otherwise("%.8e"), value)
    trimmed = F.regexp_replace(scientific, r"(\.\d+?)0*e\+0*", "$1E")
    return F.when((F.abs(value) >= 1e7) & is_finite(value), trimmed).otherwise(
        value.cast("string")
    )


def _format_floats(*columns: str) -> Column:
    """Format all columns with one lambda. A copy per column would make the generated method too large for the JIT."""
    return F.transform(F.array(*columns), float_text)


def _digest(*parts: ColumnOrName) -> Column:
    return F.sha2(F.concat_ws("_", *parts), 256)


def reading_hash() -> Column:
    """Hash a reading's sensor, timestamp (to the second) and values into its ``entry_uid``.

    If ``sensor_id`` is null, only the values are hashed.
    """
    formatted_time = F.when(
        F.isnotnull("sensor_id"), format_time("date_time", READING_TIME_PATTERN)
    )
    return _digest("sensor_id", formatted_time, _format_floats(*MEASURES.values()))


def score_hash() -> Column:
    """Hash a score row's hour, sensor, scores and means into its ``entry_uid``, skipping nulls."""
    scores = _format_floats("co_aqi", "o3_aqi", "no2_aqi", "so2_aqi")
    return _digest(
        "measure_window_end", "sensor_id", scores, "humidity_avg", "temp_avg"
    )
