"""Readers and writers at the edges of the pipeline: stored tables, the topic,
landed files, the market API and Parquet sinks."""
