"""Models trained on the sensor readings."""

from airgauge.models.apportionment import source_apportionment
from airgauge.models.calibration import no2_calibration
from airgauge.models.diagnosis import sensor_fault_diagnosis
from airgauge.models.drift import sensor_drift
from airgauge.models.forecasts import aqi_forecast, exceedance_risk
from airgauge.models.imputation import channel_imputation
from airgauge.models.per_sensor import reading_anomaly_scores, weather_response_fit
from airgauge.models.site_clusters import station_profile_clusters
from airgauge.models.station_bias import station_bias_fit

__all__ = [
    "aqi_forecast",
    "channel_imputation",
    "exceedance_risk",
    "no2_calibration",
    "reading_anomaly_scores",
    "sensor_drift",
    "sensor_fault_diagnosis",
    "source_apportionment",
    "station_bias_fit",
    "station_profile_clusters",
    "weather_response_fit",
]
