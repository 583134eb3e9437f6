WITH valid AS (
    SELECT DISTINCT *
    FROM transfers
    WHERE amount > 0 AND from_iban IN (SELECT iban FROM accounts) AND to_iban IN (SELECT iban FROM accounts)
),
outgoing (iban, total, number, latest) AS (
    SELECT from_iban, sum(amount), count(*), max(requested_at) FROM valid GROUP BY ALL
),
incoming (iban, total, number, latest) AS (
    SELECT to_iban, sum(amount), count(*), max(requested_at) FROM valid GROUP BY ALL
)
SELECT iban, (balance - coalesce(o.total, 0) + coalesce(i.total, 0))::BIGINT AS balance,
       coalesce(o.number, 0) AS sent, coalesce(i.number, 0) AS received, greatest(o.latest, i.latest) AS last_activity
FROM accounts
LEFT JOIN outgoing o USING (iban)
LEFT JOIN incoming i USING (iban)
