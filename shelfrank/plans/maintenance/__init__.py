"""Maintenance jobs that keep tables correct and compact: running totals, serving tables, corrections and archives."""
