"""Structured Streaming forms of quote ingest and mention counting. Each equals its batch form
once the stream has consumed the same input, including across a stop and restart."""
