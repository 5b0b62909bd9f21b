"""Reports on demand, generation and prices."""
