-- The five fields of the JSON text in `texts`, then typed.
objects AS (
    SELECT *, CASE WHEN NOT json_valid(text) THEN NULL WHEN json_type(text) = 'OBJECT' THEN text END AS body
    FROM texts
),
fields AS (
    SELECT *, body ->> 'epochtime' AS epochtime, body ->> 'userid' AS userid,
           body ->> 'pageid_origin' AS pageid_origin, body ->> 'pageid_target' AS pageid_target,
           body ->> 'case_status' AS case_status
    FROM objects
),
{typed}
