"""Validate uploaded CSV logs, load them into typed tables, or compute rankings directly from them."""
