"""Readers and writers: bill files, workbooks, rule files and the star store."""
