"""Weekly sales anomalies and their causes."""
