"""Readers and writers: declared schemas for every input table, workbook
ingest, validated profile loading and CSV or table sinks."""
