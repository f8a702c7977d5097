"""Funnel analytics on Spark over an append-only log of loan-application status events."""

__version__ = "0.1.0"
