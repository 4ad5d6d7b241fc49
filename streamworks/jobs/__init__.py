"""Standalone batch jobs: landing, snapshots, repricing and archiving.

Jobs take their input and output locations as parameters, write with
replace-or-append semantics that survive a rerun, and return the locations
they wrote.
"""
