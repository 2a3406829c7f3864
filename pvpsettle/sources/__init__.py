"""Declared schemas, feed readers and writers, and landing of raw feeds."""
