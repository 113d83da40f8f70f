"""Streaming jobs that process files and rows as they arrive. Each resumes from its checkpoint."""
