"""Data quality checks and profiling for landing files, staged rows and star schema tables."""
