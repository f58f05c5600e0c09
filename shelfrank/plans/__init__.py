"""Batch jobs and queries, composed from ``operators`` and ``sources``.

Each module defines DataFrame transformations and the named queries, decorated with ``@query``,
that apply them to a data directory. Queries that write output take an ``output_dir``, which
defaults to a scratch directory.
"""
