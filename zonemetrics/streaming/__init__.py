"""Structured Streaming jobs over the air-quality and bike-share feeds."""
