"""Incremental jobs on Structured Streaming.

Each job reads its input as a file stream, keeps its progress in a
checkpoint folder (so a restart resumes where it stopped) and writes its
results idempotently (a replayed batch rewrites the same rows).
"""
