"""Table replication and reconciliation on Spark.

The package copies tables between stores, finds the rows a destination lacks
(by content fingerprint or by key), checks constraints before loading, compares
schemas, previews the impact and risk of a copy, and keeps a run ledger that can
be queried like any other table.  Everything is expressed with DataFrame and
Structured Streaming operations so that Catalyst plans the work.
"""

__version__ = "0.1.0"
