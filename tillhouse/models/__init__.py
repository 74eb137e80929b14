"""NumPy models fitted inside Spark tasks on time series pre-aggregated to one row per day."""
