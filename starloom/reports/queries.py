"""Entry points that run the reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import PAYMENTS
from starloom.reports import chargebacks, customers, estimates, payments, screening
from starloom.sources.dataset import Dataset


def payments_by_year_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount per year and currency."""
    return payments.yearly_totals(Dataset(spark, data_dir).star())


def payments_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payment totals per currency by day, month, year and all time."""
    return payments.time_rollup(Dataset(spark, data_dir).star())


def payments_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gateway-by-method cube of payment totals and distinct customers per currency."""
    return payments.gateway_method_cube(Dataset(spark, data_dir).star())


def gateway_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's share of monthly payments and its month-over-month growth."""
    return payments.gateway_shares(Dataset(spark, data_dir).star())


def daily_net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payments net of debited chargebacks per currency, with a running balance."""
    return payments.net_balance(Dataset(spark, data_dir).star())


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gateway's daily count with its prior four weeks to detect outages and spikes."""
    return payments.volume_anomalies(Dataset(spark, data_dir).star())


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by payment total per year and currency."""
    return customers.top_spenders(Dataset(spark, data_dir).star())


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments, chargebacks, fraud and net amount per customer and currency."""
    return customers.customer_totals(Dataset(spark, data_dir).star())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first payment month."""
    return customers.cohort_retention(Dataset(spark, data_dir).star())


def payments_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments accepted from customers with a prior fraud notification."""
    return customers.paid_after_fraud(Dataset(spark, data_dir).star())


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with the customer's trailing seven-day activity for fraud screening."""
    return customers.velocity(Dataset(spark, data_dir).star())


def monthly_chargeback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chargeback and fraud rates per payment month and currency."""
    return chargebacks.monthly_rates(Dataset(spark, data_dir).star())


def match_chargebacks_to_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match chargebacks one-to-one to the payments they dispute."""
    return chargebacks.matched_payments(Dataset(spark, data_dir).star())


def gateway_chargeback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute chargebacks to the gateway and method of their matching payments."""
    return chargebacks.gateway_rates(Dataset(spark, data_dir).star())


def chargeback_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from payment to notification and from notification to debit."""
    return chargebacks.lag_statistics(Dataset(spark, data_dir).star())


def daily_open_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and disputed amount of open chargebacks per day."""
    return chargebacks.open_by_day(Dataset(spark, data_dir).star())


def chargeback_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a vintage analysis of cumulative chargebacks by payment month and age."""
    return chargebacks.vintage(Dataset(spark, data_dir).star())


def chargeback_ultimate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each payment month's ultimate chargeback count based on earlier months."""
    return chargebacks.ultimate_counts(Dataset(spark, data_dir).star())


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers charged the same amount on the same day under different payment IDs."""
    return screening.find_duplicate_charges(
        Dataset(spark, data_dir).table(PAYMENTS.name)
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer tokens that account for at least 0.5% of staged payments."""
    return screening.find_heavy_hitter_tokens(
        Dataset(spark, data_dir).table(PAYMENTS.name)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of payments, stratified by gateway and currency."""
    return screening.audit_draw(Dataset(spark, data_dir).star())


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal amount range per currency and method, excluding outliers."""
    return screening.normal_amounts(Dataset(spark, data_dir).star())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct customers per gateway."""
    return estimates.active_customers(Dataset(spark, data_dir).star())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per currency and payment method."""
    return estimates.amount_quantiles(Dataset(spark, data_dir).star())
