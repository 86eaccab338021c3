"""Streaming jobs that incrementally update output tables as new files arrive in an input table's directory.

Each call processes the available files, stops, and returns the stored result. Calling it again with the same
``out_dir``, on a schedule or after a crash, resumes from the checkpoint with exactly-once semantics.
"""
