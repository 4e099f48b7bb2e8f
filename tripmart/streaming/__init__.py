"""Structured Streaming jobs. None uses a watermark, because late-arriving trips must always be counted."""
