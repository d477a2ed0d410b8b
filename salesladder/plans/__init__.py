"""Runnable KPI and order jobs over a folder of tables."""
