-- Newest live record per record key of the output topic (what log compaction leaves).
WITH d AS (
    SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset", "timestamp"
    FROM aggregate_updates
    WHERE key IS NOT NULL
),
newest_in_partition AS (
    SELECT key, partition, max("offset") AS newest_offset FROM d GROUP BY key, partition
),
candidates AS (
    SELECT d.* FROM d
    JOIN newest_in_partition n ON d.key = n.key AND d.partition = n.partition AND d."offset" = n.newest_offset
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "offset" DESC) AS rn FROM candidates
)
SELECT decode(key) AS record_key, partition, "offset", decode(value) AS value
FROM ranked
WHERE rn = 1 AND value IS NOT NULL
