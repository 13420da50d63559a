"""Structured Streaming jobs. All checkpoint their progress and resume from it on restart."""
