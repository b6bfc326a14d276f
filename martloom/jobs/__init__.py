"""Jobs that write tables and return the saved data, read back from the catalog.

Without a target, a job does a trial run into a new database in the scratch directory.
"""
