"""Load payment and chargeback files into a star schema with Spark, and report on it."""
