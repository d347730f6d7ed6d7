WITH {visits},
counted AS (
    SELECT pageid, count(*) AS visits,
           count(*) FILTER (page_before = page_after AND page_before <> pageid) AS pivots
    FROM visits
    GROUP BY pageid
),
scored AS (
    SELECT pageid, visits, pivots, pivots / visits AS turnaround_rate,
           (pivots - visits * rate) / sqrt(visits * rate * (1 - rate)) AS z_score
    FROM (SELECT *, nullif(sum(pivots) OVER (), 0) / sum(visits) OVER () AS rate FROM counted)
)
SELECT *, CASE WHEN visits >= 30 AND z_score > 3
               THEN row_number() OVER (PARTITION BY visits >= 30 ORDER BY z_score DESC, pageid)
          END AS priority_no
FROM scored
