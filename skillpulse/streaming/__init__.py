"""Structured Streaming versions of the incremental jobs.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint folder so a restart resumes where it stopped, and writes to an
exactly-once sink (a file sink, or a ledger-guarded merge in
``foreachBatch``).
"""
