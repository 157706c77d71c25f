"""Models trained on payments: fraud and anomaly scores, peer groups and traffic forecasts."""
