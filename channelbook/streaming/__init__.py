"""Structured Streaming jobs that keep warehouse tables up to date and resume after a restart."""
