texts AS (SELECT msg_offset, epoch_ms(received_at) AS received, msg_value AS text FROM click_messages),
{fields},
-- The messages that are clicks, and those among them whose time lies near their arrival.
clicks AS (
    SELECT msg_offset, received, millis, who, origin, page, flag IS TRUE AS resolves, moment,
           millis - (millis % 3600000 + 3600000) % 3600000 AS hour_start
    FROM typed
    WHERE who IS NOT NULL AND millis IS NOT NULL
),
trusted AS (SELECT * FROM clicks WHERE millis BETWEEN received - 3600000 AND received + 3600000)
