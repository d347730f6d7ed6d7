WITH {visits},
judged AS (SELECT *, (page_before = page_after AND page_before <> pageid) IS TRUE AS turns FROM visits)
SELECT userid, path_no, path_length, bool_or(turns) AS has_turnaround,
       (count(*) FILTER (turns))::INT AS turnarounds,
       first(pageid ORDER BY position) FILTER (turns) AS first_pivot
FROM judged
GROUP BY userid, path_no, path_length
