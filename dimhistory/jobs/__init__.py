"""Jobs that read and modify stored tables. Each commits atomically."""
