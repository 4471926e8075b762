"""Output sinks: keyed stores, topics, the quarantine, the archive and bulk-load files."""
