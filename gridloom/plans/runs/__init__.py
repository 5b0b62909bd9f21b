"""End-to-end load pipelines and their process log."""
