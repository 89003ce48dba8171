"""Structured Streaming jobs over the request log and the HR extracts.

Every job reads files as they arrive with an explicit schema, keeps its
progress in a checkpoint folder, and writes with batch ids so that a restart
neither loses nor repeats output.
"""
