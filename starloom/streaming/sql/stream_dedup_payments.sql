SELECT DISTINCT * EXCLUDE (arrived_at) FROM payments
