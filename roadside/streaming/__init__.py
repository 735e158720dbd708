"""Structured Streaming jobs: drain newly arrived order files into the lake
and keep the pipeline's tables current batch by batch."""
