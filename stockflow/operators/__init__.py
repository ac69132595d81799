"""DataFrame operators of the export and rebuild jobs."""
