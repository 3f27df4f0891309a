SELECT userid, bank, strftime(ts, '%Y%m') AS part_month, count(*) AS payment_cnt,
       sum(amount)::DECIMAL(28, 2) AS amount_sum, max(amount) AS amount_max
FROM sms_payments
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
