"""Models trained on the sales data: segmentation, forecasts and category suggestions."""
