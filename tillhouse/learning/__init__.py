"""Models trained on the cleaned tables: segmentation, forecasting, return risk and recommendations."""
