"""Preparing training text: filters, duplicate removal, scans, scoring and source mixing."""
