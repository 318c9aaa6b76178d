"""Structured Streaming jobs: prepared-table ingest, running reports, correction merge.

Every job keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off: each input file is processed exactly once
in effect, and the result tables are replaced per micro-batch.
"""
