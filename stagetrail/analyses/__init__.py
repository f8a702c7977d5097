"""Funnel analyses built on the application fact table or cleaned events."""
