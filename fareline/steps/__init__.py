"""Standalone jobs for each step of the yearly pipeline, for debugging unexpected results.

They use the same operators as the jobs in ``fareline.plans``, with the default cleaning rules.
"""
