"""Readers and writers: extracts, landed feeds, databases, ETL definitions, stored tables."""
