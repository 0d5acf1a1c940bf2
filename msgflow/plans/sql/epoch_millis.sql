SELECT DISTINCT "partition", "offset", epoch_ms(ts) AS ts_ms, epoch_ms(receivedAt) AS received_ms,
       make_timestamp(epoch_ms(receivedAt) * 1000) AT TIME ZONE 'UTC' AS received_back
FROM callbacks
