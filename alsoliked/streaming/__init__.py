"""Structured Streaming jobs that incrementally update tables in a ``TableStore``.

Each job takes a streaming DataFrame and returns a started query. By default the query processes all
available data and terminates; with an ``interval`` it keeps running. Restarting it on the same
store resumes from the checkpoint.
"""
