"""Readers and writers: landing tables, landed JSON documents, staging CSV and versioned tables."""
