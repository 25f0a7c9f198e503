"""Every query and job as a function of a session and a snapshot folder.

A job that writes is rehearsed in a new workspace, so the snapshot never changes. Beside each
`queries.py` lie `.sql` files that state the same results in plain SQL, for the tests.
"""
