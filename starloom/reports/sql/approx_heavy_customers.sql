SELECT token_customer, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM payments WHERE token_customer IS NOT NULL GROUP BY token_customer
QUALIFY estimated_count * 200 >= total_rows
