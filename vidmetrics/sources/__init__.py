"""Data sources: warehouse tables, landed pages, JSON Lines files and the video service API."""
