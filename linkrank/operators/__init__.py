"""Relational operators: revisions, snapshots, ranking, groups and text."""
