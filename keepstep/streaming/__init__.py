"""Structured Streaming jobs.

Each job keeps its state in the table it maintains rather than in a state store. As a result, late data is never
dropped, no state accumulates in executor memory, and replaying a micro-batch after a restart is idempotent.
"""
