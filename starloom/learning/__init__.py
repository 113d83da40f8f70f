"""Models trained on the star schema: segmentation, fraud and dispute scoring, volume forecasts."""
