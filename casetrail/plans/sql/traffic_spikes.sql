WITH hours AS (
    SELECT pageid_target AS pageid, epoch_ms(date_trunc('hour', epoch_ms(epochtime))) AS hour_start,
           count(DISTINCT event_id) AS visits, count(DISTINCT userid) AS user_count
    FROM click_log
    WHERE epochtime IS NOT NULL AND pageid_target IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(visits), 0)::BIGINT FROM hours AS earlier
        WHERE earlier.pageid = hours.pageid
          AND hours.hour_start - earlier.hour_start BETWEEN 1 AND 86400000
    ) AS previous_visits
    FROM hours
    WHERE visits >= 10
)
SELECT * FROM compared WHERE 6 * visits > previous_visits
