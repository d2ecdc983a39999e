"""Explicit schemas, as mappings from column name to Spark type. Schemas are never inferred from the data.

``enqueued_time`` is UTC; all other stored timestamps are local wall-clock time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "shard": "int",
    "enqueued_time": "timestamp_ntz",
    "device_id": "string",
    "body": "binary",
}

# The case-sensitive keys of a message body.
BODY_SCHEMA = {
    "TIMESTAMP": "timestamp",
    "deviceId": "string",
    "CO": "double",
    "SO2": "double",
    "O3": "double",
    "NO2": "double",
    "temperature": "double",
    "humidity": "double",
}

VALUES_SCHEMA = dict.fromkeys(
    ("data_co", "data_o3", "data_no2", "data_so2", "humidity", "temp"), "float"
)

READINGS_SCHEMA = {
    "sensor_id": "string",
    "entry_uid": "string",
    "date_time": "timestamp_ntz",
    **VALUES_SCHEMA,
}

SCORES_SCHEMA = {
    "measure_window_start_1hr": "timestamp_ntz",
    "measure_window_start_8hr": "timestamp_ntz",
    "measure_window_end": "timestamp_ntz",
    "co_aqi": "float",
    "so2_aqi": "float",
    "no2_aqi": "float",
    "o3_aqi": "float",
    "general_aqi": "int",
    "temp_avg": "double",
    "humidity_avg": "double",
    "entry_uid": "string",
    "sensor_id": "string",
}

# Existing scores tables store the overall score as a string.
SCORE_HISTORY_SCHEMA = {**SCORES_SCHEMA, "general_aqi": "string"}

STATIONS_SCHEMA = {
    "sensor_id": "string",
    "region": "string",
    "district": "string",
    "latitude": "double",
    "longitude": "double",
    "site_type": "string",
    "device_model": "string",
    "installed_at": "timestamp_ntz",
    "notes": "string",
}

ANALYZER_HOURS_SCHEMA = {
    "sensor_id": "string",
    "hour_start": "timestamp_ntz",
    "ref_co": "double",
    "ref_o3": "double",
    "ref_no2": "double",
    "ref_so2": "double",
    "quality_flag": "string",
}

BANDS_SCHEMA = {
    "band_key": "string",
    "scheme": "string",
    "pollutant": "string",
    "upper_bound": "double",
    "conc_low": "double",
    "conc_high": "double",
    "index_low": "int",
    "index_high": "int",
}

LIMITS_SCHEMA = {
    "measure": "string",
    "unit": "string",
    "valid_min": "double",
    "valid_max": "double",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")
