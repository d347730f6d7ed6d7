WITH {messages},
gaps AS (
    SELECT *, millis - lag(millis) OVER (PARTITION BY who ORDER BY millis, msg_offset) AS gap
    FROM trusted
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY who ORDER BY millis, msg_offset) AS visit
    FROM gaps
)
SELECT who AS userid, min(millis) AS visit_start, max(millis) AS visit_end, count(*) AS click_count,
       count(*) FILTER (resolves) AS resolutions,
       last(page ORDER BY millis, msg_offset) AS last_page,
       NOT last(resolves ORDER BY millis, msg_offset) AS left_unsolved
FROM numbered
GROUP BY who, visit
