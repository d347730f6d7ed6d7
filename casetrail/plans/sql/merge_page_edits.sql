WITH {versions}
SELECT pageid, links, CASE WHEN edit_id IS NOT NULL THEN since END::BIGINT AS edited_at
FROM versions
WHERE until IS NULL AND NOT is_removed
