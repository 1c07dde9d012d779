"""Readers, writers and table storage. Paths may be any Hadoop-compatible file system URI."""
