"""Readers and writers for landing zone tables, ledgers, CSV datasets and stored downloads."""
