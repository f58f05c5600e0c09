"""Read service responses, computed in batch for all advertisers or requests."""
