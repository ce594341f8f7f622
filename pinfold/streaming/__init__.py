"""Structured Streaming jobs. Each call processes all new files and checkpoints its progress."""
