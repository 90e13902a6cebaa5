"""Readers and writers: input feeds, snapshots, text exports and relational databases."""
