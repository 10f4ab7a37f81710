"""Streaming versions of the batch jobs, built from the same operators.

Every job returns its ``StreamingQuery``. When restarted with the same checkpoint, it resumes where
it stopped, and no row is lost or counted twice.
"""
