"""Models trained on market data: forecasts, peer groups, regimes and anomaly scores."""
