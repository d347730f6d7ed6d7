WITH minutes AS (
    SELECT epoch_ms(received_at) // 60000 * 60000 AS minute_start, count(*) AS message_count,
           coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
    FROM click_messages
    GROUP BY minute_start
)
SELECT *, sum(message_count) OVER (ORDER BY minute_start) * 1000
          / (minute_start + 60000 - min(minute_start) OVER ()) AS average_per_second
FROM minutes
