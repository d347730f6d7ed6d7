WITH {paths},
ranked AS (
    SELECT epoch_ms(date_trunc('week', epoch_ms(path_start))) AS week_start, path, count(*) AS path_count,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, path) AS rank_no
    FROM paths
    GROUP BY week_start, path
)
SELECT this.week_start, this.rank_no::INT AS rank_no, this.path, this.path_count,
       earlier.rank_no AS previous_rank, coalesce(earlier.path_count, 0) AS previous_count
FROM ranked AS this
LEFT JOIN ranked AS earlier
       ON earlier.path = this.path AND earlier.week_start = this.week_start - 604800000
WHERE this.rank_no <= 1000
