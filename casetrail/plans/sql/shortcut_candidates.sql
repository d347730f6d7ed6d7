WITH {visits},
{links},
savings AS (
    SELECT pageid AS from_page, last_page AS to_page, path_length - min(position) - 1 AS saved
    FROM visits
    WHERE is_resolved AND pageid <> last_page
    GROUP BY userid, path_no, path_length, pageid, last_page
)
SELECT (row_number() OVER (ORDER BY sum(saved) DESC, from_page, to_page))::INT AS rank_no,
       from_page, to_page, count(*) AS paths_helped, sum(saved)::BIGINT AS clicks_saved
FROM savings ANTI JOIN links USING (from_page, to_page)
WHERE saved > 0
GROUP BY from_page, to_page
QUALIFY rank_no <= 1000
