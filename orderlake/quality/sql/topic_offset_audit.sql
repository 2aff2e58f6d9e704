WITH steps AS (
    SELECT topic, msg_partition, msg_offset,
           coalesce(lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
                    - msg_offset - 1, 0) AS skipped
    FROM order_messages
)
SELECT topic, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (WHERE skipped > 0) AS gap_count,
       CAST(sum(skipped) AS BIGINT) AS missing_offsets, max(skipped) AS longest_gap,
       min(msg_offset) FILTER (WHERE skipped > 0) + 1 AS first_missing
FROM steps
GROUP BY 1, 2
