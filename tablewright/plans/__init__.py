"""Jobs and queries, organized by domain.

A *job* takes a session and its input and output paths, and returns a
:class:`~tablewright.plans.results.JobResult`; every job is exposed through the CLI. A *query* takes a session
and a directory of Parquet tables and returns a DataFrame; any files it writes go to the shared directory.
"""
