{visits},
-- The Markov chain of the paths: what happens on each page, and the chance of each move.
stops AS (
    SELECT pageid, count(*) AS visits, count(*) FILTER (position = 1) AS entries,
           count(*) FILTER (page_after IS NULL AND is_resolved) / count(*) AS solves
    FROM visits
    GROUP BY pageid
),
moves AS (
    SELECT pageid, page_after,
           count(*) / sum(count(*)) OVER (PARTITION BY pageid) AS probability
    FROM visits
    GROUP BY pageid, page_after
)
