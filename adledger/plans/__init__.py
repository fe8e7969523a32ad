"""Jobs: read tables from a folder, run operators, write stores.

``queries`` holds the read-only reports and lookups, ``stores`` the table
layouts jobs write, ``jobs`` the writing batch jobs.
"""
