"""Structured Streaming jobs that restart from their checkpoints without losing or duplicating rows."""
