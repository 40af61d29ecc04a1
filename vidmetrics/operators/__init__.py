"""Reusable DataFrame operators for the jobs and reports."""
