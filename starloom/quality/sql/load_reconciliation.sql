SELECT feed, arrived_at::DATE AS arrival_date, count(*) AS staged_rows,
    count(*) - count(fault) AS loaded_rows, count(fault) AS rejected_rows,
    sum(money)::DECIMAL(28, 2) AS staged_amount,
    sum(if(fault IS NULL, money, 0))::DECIMAL(28, 2) AS loaded_amount,
    sum(if(fault IS NULL, 0, money))::DECIMAL(28, 2) AS rejected_amount
FROM staged GROUP BY feed, arrival_date
