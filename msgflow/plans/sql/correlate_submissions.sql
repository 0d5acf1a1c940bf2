WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages)
SELECT c.externalId AS key, c.ts AS ts,
       {'messageid': c.messageid, 'externalId': c.externalId, 'type': c.type, 'from': c."from", 'to': c."to",
        'receivedAt': c.receivedAt} AS submitted,
       {'id': m.id, 'from': m."from", 'to': m."to", 'price': m.price, 'cost': m.cost, 'country': m.country} AS message,
       c."partition" AS c_partition, c."offset" AS c_offset, m."partition" AS m_partition, m."offset" AS m_offset
FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000
