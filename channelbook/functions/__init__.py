"""Shared column expressions for exact monetary arithmetic, event metrics, timestamps and text formatting."""
