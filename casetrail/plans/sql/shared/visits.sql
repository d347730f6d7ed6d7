{paths},
-- One row for each page of each path.
visits AS (
    SELECT userid, path_no, path_length, is_resolved, position, path[position] AS pageid,
           path[position - 1] AS page_before, path[position + 1] AS page_after,
           path[-1] AS last_page
    FROM (SELECT *, unnest(generate_series(1, path_length)) AS position FROM paths)
)
