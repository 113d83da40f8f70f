"""The extract, transform and load stages, and the pipelines that orchestrate them."""
