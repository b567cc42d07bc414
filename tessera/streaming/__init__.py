"""Structured Streaming jobs over arriving order lines and customer changes.

The jobs take a streaming DataFrame (for example a file source on a landing
folder) and keep their results in stored tables with a checkpoint, so a
stopped query resumes where it left off without losing or repeating input.
"""
