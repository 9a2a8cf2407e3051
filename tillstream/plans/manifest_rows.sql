-- The manifest lines with six fields and a valid time, the time rewritten in UTC.
WITH lines AS (
    SELECT message_id, string_split(rtrim(value, '|'), '|') AS fields, try_cast(fields[4] AS TIMESTAMPTZ) AS happened
    FROM shipment_feed
    WHERE NOT starts_with(value, '<')
)
SELECT message_id, fields[1] AS ORDER_ID, fields[2] AS CARRIER_CONSIGNMENT_NUMBER, fields[5] AS EVENT_LABEL,
    lower(fields[3]) AS EVENT_TYPE, fields[6] AS EVENT_CODE,
    strftime(make_timestamp(epoch_us(happened)), '%Y-%m-%dT%H:%M:%S.%gZ') AS "DATE"
FROM lines
WHERE len(fields) = 6
    AND regexp_full_match(fields[4], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d:[0-5]\d)')
    AND happened IS NOT NULL
