SELECT currency_code, level,
    if(level <> 'all', year(payment_date), NULL) AS anio,
    if(level IN ('month', 'day'), month(payment_date), NULL) AS mes,
    if(level = 'day', day(payment_date), NULL) AS dia,
    count(*) AS payment_count, sum(money)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS level FROM paid)
WHERE payment_date IS NOT NULL GROUP BY ALL
