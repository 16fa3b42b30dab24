"""Readers and writers for the exported tables, the topic and the result tables."""
