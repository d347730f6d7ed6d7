WITH counted AS (
    SELECT edit_id, pageid,
           count(*) FILTER (click.epochtime < edit.epochtime) AS visits_before,
           count(*) FILTER (click.epochtime >= edit.epochtime) AS visits_after,
           avg((case_status IS TRUE)::INT) FILTER (click.epochtime < edit.epochtime) AS rate_before,
           avg((case_status IS TRUE)::INT) FILTER (click.epochtime >= edit.epochtime) AS rate_after,
           avg((case_status IS TRUE)::INT) AS p
    FROM (SELECT DISTINCT edit_id, pageid, epochtime FROM page_edits WHERE NOT is_removed) AS edit
    LEFT JOIN click_log AS click
           ON pageid_target = pageid
          AND click.epochtime >= edit.epochtime - 604800000
          AND click.epochtime < edit.epochtime + 604800000
    GROUP BY edit_id, pageid
)
SELECT * EXCLUDE (p),
       CASE WHEN visits_before > 0 AND visits_after > 0 AND p > 0 AND p < 1
            THEN (rate_after - rate_before) / sqrt(p * (1 - p) * (1 / visits_before + 1 / visits_after))
       END AS z_score
FROM counted
