-- Per topic partition of the input topic: records, repeated deliveries, offset and arrival ranges, keys.
WITH per_offset AS (
    SELECT partition, "offset", count(*) AS deliveries, max(key) AS key,
           min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM sensor_records
    GROUP BY partition, "offset"
)
SELECT partition,
       count(*) AS records,
       sum(deliveries - 1) AS repeated,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       min(first_ts) AS first_arrival,
       max(last_ts) AS last_arrival,
       count(DISTINCT key) AS keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM per_offset
GROUP BY partition
