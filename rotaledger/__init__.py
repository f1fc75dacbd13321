"""Point-in-time analytics for chit funds (rotating savings groups), built on PySpark.

Jobs live in `rotaledger.plans` and `rotaledger.streaming`. Each takes a Spark session and a
table source and returns a DataFrame. Jobs compose the domain transformations in
`rotaledger.ledger`, which build on the generic `operators`, `functions` and `sources` packages.
"""

__version__ = "0.2.0"
