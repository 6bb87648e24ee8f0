"""Whole jobs over a lake folder, the end-to-end pipeline and the daily backfill."""
