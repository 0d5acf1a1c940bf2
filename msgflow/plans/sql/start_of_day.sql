SELECT request_id, as_of, CAST(as_of AT TIME ZONE 'UTC' AS DATE) AS day,
       make_timestamp((epoch_ms(as_of) // 86400000) * 86400000 * 1000) AT TIME ZONE 'UTC' AS day_start,
       (epoch_ms(as_of) // 86400000) * 86400000 AS day_start_ms
FROM lookup_requests
