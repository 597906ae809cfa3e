"""Typed readers and writers: stored tables, landed responses, register CSV, sinks."""
