"""Readers and writers: CSV tables, topic folders and the model store."""
