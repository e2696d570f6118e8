"""Typed readers for reports and stored tables, and the table store."""
