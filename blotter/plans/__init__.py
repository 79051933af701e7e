"""Composed jobs: cleaning runs, loads, refreshes and the dashboard."""
