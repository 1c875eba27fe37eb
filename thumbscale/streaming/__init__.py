"""Structured Streaming jobs that keep the study's tables up to date.

Each job stores its checkpoint and results under one output directory. Restarting it with the same directory
resumes from the checkpoint without losing or duplicating input.
"""
