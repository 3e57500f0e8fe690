"""Structured Streaming forms of the jobs: the same results as the batch jobs, computed over files
as they arrive, with checkpointed progress so a restarted query neither loses nor repeats work."""
