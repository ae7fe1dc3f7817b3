"""The write path: tables, the sink that writes to them, and table maintenance jobs."""
