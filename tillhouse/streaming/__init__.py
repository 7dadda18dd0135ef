"""Streaming ingestion.

A stream writes each incoming record to Bronze exactly once. After every micro-batch, downstream
tasks update their own tables from the new Bronze data. Late records are always accepted, so there
are no watermarks, and state is kept in tables rather than in executor memory.
"""
