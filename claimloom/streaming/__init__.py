"""Structured Streaming jobs that keep tables up to date as requests, scans and claim versions arrive.

Late data is never dropped, so a watermark cannot be used to evict entries from a state store. The jobs keep
their state in partitioned tables instead, and each micro-batch reads only the partitions it affects.
"""
