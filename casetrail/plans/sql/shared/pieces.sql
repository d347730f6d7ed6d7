-- The clicks of `chosen` cut into pieces, per `scope` and user; `tie` orders simultaneous clicks.
placed AS (
    SELECT *, row_number() OVER (PARTITION BY scope, who ORDER BY millis, tie, page NULLS FIRST) AS click_no
    FROM chosen
    WHERE who IS NOT NULL AND millis IS NOT NULL
),
pieced AS (
    SELECT *, count(*) FILTER (resolves) OVER (
        PARTITION BY scope, who ORDER BY click_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS piece
    FROM placed
),
pieces AS (
    SELECT scope, who, list(page ORDER BY click_no) FILTER (page IS NOT NULL) AS path,
           min(millis) AS path_start, max(millis) AS path_end, bool_or(resolves) AS is_resolved,
           last(tie ORDER BY click_no) AS last_tie
    FROM pieced
    GROUP BY scope, who, piece
    HAVING count(page) > 0
)
