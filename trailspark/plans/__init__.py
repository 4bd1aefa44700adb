"""Jobs that read named tables, run operators and publish the results.

Every job is idempotent and safe to rerun. It overwrites its output tables, and an interrupted run leaves
the previous versions intact.
"""
