"""Readers and writers: landed snapshots, catalog tables, exports."""
