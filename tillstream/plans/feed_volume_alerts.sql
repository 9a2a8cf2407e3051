-- Distinct messages per feed and hour, against the median of the same hour on the seven days before.
WITH counts AS (
    SELECT feed, CAST(floor(epoch(publish_time) / 3600) AS BIGINT) AS slot, count(DISTINCT message_id) AS messages
    FROM (
        SELECT 'pixel_log' AS feed, message_id, publish_time FROM pixel_log
        UNION ALL SELECT 'navigation_feed', message_id, publish_time FROM navigation_feed
        UNION ALL SELECT 'shipment_feed', message_id, publish_time FROM shipment_feed
        UNION ALL SELECT 'tracking_feed', message_id, publish_time FROM tracking_feed
    )
    GROUP BY ALL
),
all_hours AS (
    SELECT feed, slot, coalesce(messages, 0) AS messages
    FROM (SELECT feed, unnest(generate_series(min(slot), max(slot))) AS slot FROM counts GROUP BY feed)
    LEFT JOIN counts USING (feed, slot)
),
compared AS (
    SELECT today.feed, today.slot, today.messages, quantile_disc(earlier.messages, 0.5) AS baseline
    FROM all_hours AS today
    JOIN all_hours AS earlier ON earlier.feed = today.feed
        AND today.slot - earlier.slot IN (24, 48, 72, 96, 120, 144, 168)
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT feed, to_timestamp(slot * 3600) AS hour_start, messages, baseline,
    CASE WHEN messages > 3 * baseline + 10 THEN 'surge' WHEN baseline > 3 * messages + 10 THEN 'stall' ELSE 'none' END
        AS alert
FROM compared
