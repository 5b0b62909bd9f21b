"""Build fact rows from staged time series."""
