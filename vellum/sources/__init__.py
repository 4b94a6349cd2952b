"""Readers and writers: landed tables, raw CSV files, the publication and the catalog."""
