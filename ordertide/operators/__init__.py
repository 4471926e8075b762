"""DataFrame-to-DataFrame transforms, shared by the batch reports and the streaming jobs."""
