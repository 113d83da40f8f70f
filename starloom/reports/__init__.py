"""Analytical reports on the star schema. Amounts are never summed across currencies."""
