"""Models trained on the archive: forecasting, breach risk, fault detection, clustering and anomaly detection."""
