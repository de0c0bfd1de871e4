"""Readers and writers: archives, text and JSON files, the warehouse, and exports."""
