"""Table load strategies: full refresh, backfill, append and upsert."""
