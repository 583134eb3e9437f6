WITH RECURSIVE once AS (SELECT DISTINCT * FROM transfers),
valid AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY from_iban ORDER BY requested_at, transfer_id) AS turn
    FROM once
    WHERE amount > 0 AND to_iban IN (SELECT iban FROM accounts)
),
steps (iban, turn, transfer_id, status, available) AS (
    SELECT iban, 0::BIGINT, NULL::BIGINT, 'opening', balance::BIGINT FROM accounts
    UNION ALL
    SELECT s.iban, t.turn, t.transfer_id, IF(s.available >= t.amount, 'accepted', 'refused'),
           s.available - IF(s.available >= t.amount, t.amount, 0)
    FROM steps s
    JOIN valid t ON t.from_iban = s.iban AND t.turn = s.turn + 1
)
SELECT transfer_id, coalesce(status, 'invalid') AS status, available AS available_after
FROM once LEFT JOIN steps USING (transfer_id)
