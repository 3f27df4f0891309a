WITH notices AS (
    SELECT msg_id, userid, ts,
           coalesce(nullif(regexp_extract(msg, '[\[【]([\p{L}\p{N}_]+行)[\]】]', 1), ''),
                    CASE WHEN contains(msg, '工行') THEN '工商银行' END) AS sender,
           try_cast(replace(regexp_extract(msg, '(?:[0-9],?)+\.[0-9]{2}'), ',', '') AS DECIMAL(18, 2))
               AS amount
    FROM bank_sms
    WHERE regexp_matches(msg, '支付|支出|支取|扣款')
)
SELECT DISTINCT msg_id, userid, ts, if(contains(sender, '农行'), '农业银行', sender) AS bank, amount
FROM notices
WHERE sender IS NOT NULL AND amount IS NOT NULL
