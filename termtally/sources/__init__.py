"""Readers and writers for corpora, models and results on any file system Spark can access."""
