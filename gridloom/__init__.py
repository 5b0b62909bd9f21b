"""Gridloom: an electricity, weather and socio-economic warehouse built from Spark jobs."""

__version__ = "0.1.0"
