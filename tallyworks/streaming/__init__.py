"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job checkpoints to ``<output_dir>/checkpoint``. When restarted with the same directory, it resumes from the
checkpoint and processes each row exactly once.
"""
