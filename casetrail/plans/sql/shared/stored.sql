fields AS (SELECT * FROM stored_clicks),
{typed},
-- The stored clicks, with their day's folder if its name is all digits.
stored AS (
    SELECT *, flag IS TRUE AS resolves, flag IS TRUE AS tie,
           CASE WHEN dir_year ~ '^\d\d\d\d$' AND dir_month ~ '^\d\d$' AND dir_day ~ '^\d\d$'
                THEN 'year=' || dir_year || '/month=' || dir_month || '/day=' || dir_day
           END AS day_folder
    FROM typed
)
