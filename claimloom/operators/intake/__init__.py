"""Ingest and export claims and their attachments."""
