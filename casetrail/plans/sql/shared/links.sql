links AS (
    SELECT DISTINCT * FROM (SELECT pageid AS from_page, unnest(links) AS to_page FROM site_pages)
    WHERE to_page IS NOT NULL
)
