WITH {messages},
chosen AS (SELECT *, 0 AS scope, msg_offset AS tie FROM trusted),
{pieces}
SELECT last_tie AS closing_offset, who AS userid, path, path_start, path_end
FROM pieces
WHERE is_resolved
