WITH valid AS (
    SELECT DISTINCT *
    FROM transfers
    WHERE amount > 0 AND from_iban IN (SELECT iban FROM accounts) AND to_iban IN (SELECT iban FROM accounts)
),
entries (transfer_id, side, iban, requested_at, signed_amount) AS (
    SELECT transfer_id, 'debit', from_iban, requested_at, -amount::BIGINT FROM valid
    UNION ALL
    SELECT transfer_id, 'credit', to_iban, requested_at, amount FROM valid
)
SELECT entries.*, (balance + sum(signed_amount) OVER statement)::BIGINT AS balance_after, balance_after < 0 AS overdrawn
FROM entries JOIN accounts USING (iban)
WINDOW statement AS (PARTITION BY iban ORDER BY requested_at, transfer_id, side DESC)
