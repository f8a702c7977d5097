"""Batch jobs that build and refresh the warehouse tables."""
