"""Models trained on warehouse data: holiday risk, account segmentation, feed forecasts and anomaly detection."""
