"""Readers for claim tables and writers for job results."""
