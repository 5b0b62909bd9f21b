"""Dimension table builds, history tracking and key lookups."""
