"""Maintenance jobs that update, repair and export warehouse tables."""
