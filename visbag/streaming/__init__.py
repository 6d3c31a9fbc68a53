"""Structured Streaming jobs: incremental ingest, arrival counts, streaming
histograms and streaming scoring, each with a checkpoint for restarts."""
