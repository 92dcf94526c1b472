"""Models for monitoring baselines, decline classification and clustering, and order anomalies."""
