"""Structured Streaming jobs that update tables incrementally as files arrive.

None of them uses a watermark. A newly listed repository can contain commits that are years old,
and data can be replayed at any time, so late rows are never dropped and state is retained
indefinitely. Each job stores its checkpoint next to its table and resumes from it when restarted
with the same location.
"""
