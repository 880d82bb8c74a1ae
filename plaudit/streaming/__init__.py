"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Reviews arrive days to years late and must still be counted, so no job sets a watermark. Each job
takes a streaming DataFrame and an output folder for its tables and checkpoint. When restarted with
the same folder, it resumes from the checkpoint and processes every row exactly once.
"""
