"""Readers and writers: stored tables, source queries, report snapshots, appends."""
