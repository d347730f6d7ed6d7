WITH {paths},
{robots},
counted AS (
    SELECT path, count(*) - count(click_count) AS path_count, count(click_count) AS robot_count
    FROM paths LEFT JOIN robots USING (userid)
    GROUP BY path
)
SELECT (row_number() OVER (ORDER BY path_count DESC, path))::INT AS rank_no, *
FROM counted
WHERE path_count > 0
QUALIFY rank_no <= 1000
