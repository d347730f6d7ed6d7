-- Every state of a page with the time from which, and until which, it was in force.
versions AS (
    SELECT *, lead(since) OVER (PARTITION BY pageid ORDER BY since, edit_id NULLS FIRST) AS until
    FROM (
        SELECT pageid, -9223372036854775808 AS since, NULL AS edit_id, false AS is_removed, links
        FROM site_pages
        UNION
        SELECT pageid, epochtime, edit_id, is_removed, links FROM page_edits
    )
)
