"""Streaming versions of the batch analyses. Every stream resumes after a restart without data loss or duplicates."""
