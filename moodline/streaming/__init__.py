"""Micro-batch runners and the streaming jobs."""
