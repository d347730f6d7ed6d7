WITH {visits},
weighted AS (
    SELECT *, pow(0.5, path_length - position)
              / sum(pow(0.5, path_length - position)) OVER (PARTITION BY userid, path_no) AS decay
    FROM visits
    WHERE is_resolved
)
SELECT pageid, sum(1 / path_length) AS linear_credit, sum(decay) AS decay_credit,
       count(DISTINCT [userid, path_no]) FILTER (pageid <> last_page) AS assists
FROM weighted
GROUP BY pageid
