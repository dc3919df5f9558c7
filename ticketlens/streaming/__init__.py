"""Structured Streaming jobs: current ticket state, review windows, deduplication,
incremental fact building, incremental subscription loading and the review backlog."""
