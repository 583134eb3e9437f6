WITH valid AS (
    SELECT DISTINCT *
    FROM transfers
    WHERE amount > 0 AND from_iban IN (SELECT iban FROM accounts) AND to_iban IN (SELECT iban FROM accounts)
),
turnover AS (
    SELECT iban, balance,
           (SELECT coalesce(sum(amount), 0) FROM valid WHERE from_iban = iban)::BIGINT AS debited,
           (SELECT coalesce(sum(amount), 0) FROM valid WHERE to_iban = iban)::BIGINT AS credited
    FROM accounts
)
SELECT iban, debited, credited, balance - debited + credited AS closing_balance FROM turnover
