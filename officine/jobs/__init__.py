"""Batch jobs that write data: refreshing the store, staging feeds, exporting tables and publishing reports."""
