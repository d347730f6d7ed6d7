-- Each logged click with the number of resolving clicks before it, and the paths that they form.
-- Numbering the rows first keeps copies of one click in one order in every later window.
placed AS (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY epochtime, event_id) AS click_no
    FROM click_log
    WHERE userid IS NOT NULL AND epochtime IS NOT NULL
),
pieced AS (
    SELECT *, count(*) FILTER (case_status) OVER (
        PARTITION BY userid ORDER BY click_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS piece
    FROM placed
),
paths AS (
    SELECT userid, piece,
           row_number() OVER (PARTITION BY userid ORDER BY piece) AS path_no,
           list(pageid_target ORDER BY click_no) FILTER (pageid_target IS NOT NULL) AS path,
           count(pageid_target)::INT AS path_length,
           min(epochtime) AS path_start,
           max(epochtime) AS path_end,
           first(pageid_origin ORDER BY click_no) AS origin_page,
           bool_or(case_status IS TRUE) AS is_resolved
    FROM pieced
    GROUP BY userid, piece
    HAVING count(pageid_target) > 0
)
