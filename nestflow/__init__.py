"""nestflow: keep nested account-profile documents in step with the relational tables behind them.

The library reads a root table, its child tables and their lookups, finds the accounts touched by
row-change feeds, rebuilds only their documents as nested arrays of structs and publishes them as
keyed JSON messages. Every step is a Spark DataFrame plan; the modules are grouped as

* ``sources``   - table registration, change log, cursor history, outbox and document store I/O
* ``functions`` - column expressions: account keys, JSON envelopes, null structs, broadcasting
* ``operators`` - reusable relational building blocks: nesting, flat joins, change capture, reports
* ``plans``     - the profile document and the refresh cycles built from the operators
* ``streaming`` - Structured Streaming forms of the refresh and of the change-log monitors
"""

__version__ = "0.1.0"
