"""Readers and writers for warehouse tables, feed files and report folders."""
