WITH accounts AS (
    SELECT *
    FROM subscriber
    WHERE city_code = '2301' AND length(serv_no) = 11 AND starts_with(serv_no, '1')
    QUALIFY row_number() OVER (PARTITION BY serv_no, part_month ORDER BY user_id DESC, cust_id DESC) = 1
)
SELECT DISTINCT serv_no AS userid, user_id, a.cust_id, coalesce(cust_gender, c.gender) AS gender,
       coalesce(cust_age, c.age) AS age, coalesce(cust_birth_date, birth_month) AS birth_date,
       c.nation, c.language, part_month
FROM accounts a
JOIN customer_base c ON c.cust_id = a.cust_id AND c.part_date = a.part_month || '01'
