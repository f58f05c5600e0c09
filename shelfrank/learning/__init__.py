"""Models trained on the logs: smoothed rates, click probabilities, forecasts, suggestions, segments and exploration.

Training starts from per-product aggregates, so the log is scanned once regardless of the number of iterations.
"""
