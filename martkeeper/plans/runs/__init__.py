"""Monitoring of the scheduler's workflow runs and their tasks."""
