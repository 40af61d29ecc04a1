"""Dashboard and operational reports built from the snapshots and landed pages."""
