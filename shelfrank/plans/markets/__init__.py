"""Analyze relationships between advertisers based on shared products."""
