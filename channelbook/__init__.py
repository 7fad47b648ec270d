"""Spark jobs that build validated channel performance tables from ad spend, web events and CRM deals."""

__version__ = "0.1.0"
