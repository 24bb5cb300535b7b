"""Readers and writers of the text formats, stored tables and shared storage."""
