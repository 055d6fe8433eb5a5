"""Structured Streaming jobs: continuous staging and a live monthly report."""
