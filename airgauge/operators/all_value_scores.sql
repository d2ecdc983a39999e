-- The score of every stored or streamed pollutant value under every scheme.
-- uses: decoded_messages
WITH measured AS (
    SELECT DISTINCT unnest(['CO', 'O3', 'NO2', 'SO2']) AS pollutant,
        unnest([data_co, data_o3, data_no2, data_so2]) AS value
    FROM (FROM iot_data UNION ALL BY NAME FROM decoded_messages)
)
SELECT scheme, pollutant, value,
    try_cast(trunc(CASE
        WHEN value IS NULL THEN 0
        WHEN index_low = index_high THEN index_low
        ELSE ((index_high - index_low) / (conc_high - conc_low)) * (value::double - conc_low) + index_low
    END) AS int) AS score
FROM measured JOIN aqi_bands USING (pollutant)
WHERE coalesce(value::double <= upper_bound, true)
QUALIFY row_number() OVER (PARTITION BY scheme, pollutant, value ORDER BY upper_bound NULLS LAST, conc_low DESC) = 1
