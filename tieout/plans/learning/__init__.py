"""Machine learning and anomaly detection jobs."""
