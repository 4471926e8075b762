"""Input sources: stored tables, stored logs and brokers."""
