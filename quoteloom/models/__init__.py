"""Models trained on quotes: forecasts, clusters, factors, regimes and anomaly scores."""
