"""Structured Streaming versions of the jobs.

Each job processes the files that have arrived since its last run and returns the table it
maintains. Call it again with the same ``target`` to resume. Late-arriving rows are never dropped.
"""
