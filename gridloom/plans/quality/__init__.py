"""Data quality checks, repairs and profiling for staged and loaded data."""
