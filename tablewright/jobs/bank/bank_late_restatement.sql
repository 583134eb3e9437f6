WITH valid AS (
    SELECT DISTINCT *, requested_at::DATE AS value_day,
           max(requested_at::DATE) OVER (ORDER BY transfer_id) AS booking_day
    FROM transfers
    WHERE amount > 0 AND from_iban IN (SELECT iban FROM accounts) AND to_iban IN (SELECT iban FROM accounts)
),
legs AS (
    SELECT transfer_id, value_day, booking_day, from_iban AS iban, -amount::BIGINT AS moved FROM valid
    UNION ALL
    SELECT transfer_id, value_day, booking_day, to_iban, amount FROM valid
)
SELECT close_day, iban,
       (balance + coalesce(sum(moved) FILTER (booking_day <= close_day), 0))::BIGINT AS published_balance,
       (balance + coalesce(sum(moved) FILTER (value_day <= close_day), 0))::BIGINT AS restated_balance,
       count(DISTINCT transfer_id) FILTER (value_day <= close_day AND close_day < booking_day) AS late_transfers
FROM (SELECT DISTINCT value_day AS close_day FROM valid) CROSS JOIN accounts LEFT JOIN legs USING (iban)
GROUP BY close_day, iban, balance
