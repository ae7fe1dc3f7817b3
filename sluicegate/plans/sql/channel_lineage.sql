WITH RECURSIVE descended AS (
    SELECT channel_id, channel_id AS root_channel_id, opened_at AS root_opened_at,
           0::BIGINT AS generation, recreated_from IS NULL AS root_is_fresh
    FROM channels
    WHERE recreated_from IS NULL OR recreated_from NOT IN (SELECT channel_id FROM channels)
    UNION ALL
    SELECT c.channel_id, d.root_channel_id, d.root_opened_at, d.generation + 1, d.root_is_fresh
    FROM channels c JOIN descended d ON c.recreated_from = d.channel_id
)
SELECT channel_id, root_channel_id, root_opened_at, generation, root_is_fresh
FROM channels LEFT JOIN descended USING (channel_id)
