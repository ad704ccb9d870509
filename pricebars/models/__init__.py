"""Models trained on price bars. Spark scans the data; only parameters reach the driver."""
