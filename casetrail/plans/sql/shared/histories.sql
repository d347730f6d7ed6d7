-- Each distinct logged click beside its neighbours in the user's history.
histories AS (
    SELECT *, lag(epochtime) OVER history AS time_before,
           lag(pageid_target) OVER history AS target_before,
           lag(case_status) OVER history AS status_before,
           lead(epochtime) OVER history AS time_after
    FROM (SELECT DISTINCT * FROM click_log WHERE userid IS NOT NULL AND epochtime IS NOT NULL)
    WINDOW history AS (PARTITION BY userid ORDER BY epochtime, event_id)
)
