"""Storage at the edges and the daily, backfill and merge runs built on it."""
