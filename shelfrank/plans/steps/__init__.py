"""Intermediate results of the daily job and the serving queries, with one query per step.

Use these to debug why a product is or is not ranked. Each query returns the output of one
step, computed with the same operators as the jobs.
"""
