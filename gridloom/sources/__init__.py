"""Data sources and sinks: input tables, document readers, warehouse tables and the run log."""
