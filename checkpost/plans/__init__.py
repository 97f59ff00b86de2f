"""Runnable jobs over a folder of tables, and the dashboard refresh."""
