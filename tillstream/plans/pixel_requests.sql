-- The log entries whose URL, agent and receive time are JSON strings, and whose URL has a query.
WITH entries AS (
    SELECT message_id, CASE WHEN json_valid(value) THEN value END AS entry,
        json_extract(entry, '$.httpRequest.requestUrl') AS address,
        json_extract(entry, '$.httpRequest.userAgent') AS agent,
        json_extract(entry, '$.receiveTimestamp') AS received
    FROM pixel_log
)
SELECT message_id, lower(address ->> '$') AS url, agent ->> '$' AS user_agent, received ->> '$' AS receive_timestamp
FROM entries
WHERE json_type(address) = 'VARCHAR' AND json_type(agent) = 'VARCHAR' AND json_type(received) = 'VARCHAR'
    AND instr(address ->> '$', '?') > 1
