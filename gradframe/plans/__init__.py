"""Ready-made queries over a folder of the standard tables.

Each is a function of a session and that folder which returns a DataFrame; what it writes on the way
goes to a new place in the shared folder. Where plain SQL can state the result, a ``*_SQL`` constant
beside the query does so in DuckDB's dialect, and the tests compare the two.
"""
