"""Streaming jobs that update stored tables exactly once, despite late or duplicate rows.

Lateness is unbounded, so there are no watermarks. State is kept in the stored tables themselves,
and each micro-batch commits one new snapshot.
"""
