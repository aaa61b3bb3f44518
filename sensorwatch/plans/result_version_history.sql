-- Per record key of the output topic: versions, tombstones, first and last publication, deleted at the end.
WITH d AS (
    SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset", "timestamp"
    FROM aggregate_updates
    WHERE key IS NOT NULL
)
SELECT decode(key) AS record_key,
       count(value) AS versions,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_published,
       max("timestamp") AS last_published,
       arg_max(value IS NULL, "offset") AS deleted
FROM d
GROUP BY key
