"""Readers and writers: typed tables, dump records and text formats."""
