"""Integration, cleaning, quality scoring and export of the socio-economic indicators."""
