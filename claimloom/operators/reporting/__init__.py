"""Searches, printed reports, claim documents and dashboard indicators."""
