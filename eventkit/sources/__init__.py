"""Readers and writers: tables with declared schemas, topic logs, and sinks."""
