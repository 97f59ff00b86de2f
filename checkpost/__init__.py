"""checkpost: Spark analytics for police check-post traffic-stop ledgers.

The package loads and cleans raw stop logs into a typed ledger, computes the
dashboard's headline figures and reports, scores new stop submissions against
the ledger's history, and keeps submission ledgers up to date from a stream.
Every operator is a function from DataFrame to DataFrame, so Catalyst plans the
whole job and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
