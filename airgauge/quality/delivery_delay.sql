-- uses: parsed_messages
SELECT device_id, count(*) AS messages, count(delay) AS timed, min(delay) AS min_delay_s,
    list(delay ORDER BY delay NULLS LAST)[ceil(count(delay) / 2)::bigint] AS median_delay_s,
    list(delay ORDER BY delay NULLS LAST)[ceil(95 * count(delay) / 100)::bigint] AS p95_delay_s,
    max(delay) AS max_delay_s, count(*) FILTER (delay > 600) AS late, count(*) FILTER (delay < 0) AS ahead
FROM (
    SELECT DISTINCT message_id, device_id, (epoch_us(enqueued_time) - epoch_us(device_time)) / 1e6 AS delay
    FROM parsed_messages
)
GROUP BY device_id
