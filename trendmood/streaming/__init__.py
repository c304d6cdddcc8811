"""Structured Streaming jobs. Each resumes from the checkpoint in its folder on restart."""
