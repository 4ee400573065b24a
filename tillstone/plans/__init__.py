"""Batch jobs, by subject. Each takes a session and a location, and returns its result as a DataFrame.

Jobs that write take an ``output`` folder, which becomes a ``Store``. Without one they write to the scratch
folder, which is enough to look at a result. Beside each subject's ``jobs.py`` lies SQL that states the same
results independently, for ``tillstone.crosscheck``.
"""
