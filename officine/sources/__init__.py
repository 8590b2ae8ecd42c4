"""Readers and writers for tables, feed files, the delivery archive, the store and scratch storage."""
