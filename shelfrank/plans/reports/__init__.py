"""Reports on the logs and on the published rankings: traffic, data quality, stability and accuracy."""
