WITH {histories}
SELECT event_id, userid, epochtime, pageid_origin, target_before AS expected_origin,
       epochtime - time_before AS gap_ms
FROM histories
WHERE status_before IS NOT TRUE AND target_before <> pageid_origin
