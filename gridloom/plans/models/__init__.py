"""Models trained on the staged time series, persisted, and evaluated on later readings."""
