SELECT feed, file_name, source_id, payment_date, token_customer, amount FROM landed
