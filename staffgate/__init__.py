"""staffgate: identity and workforce data jobs on Spark.

Derives the current staff roster from raw HR tables, reconciles it with a user
directory, applies the resulting changes as snapshot merges, resolves single
sign-on identities, and audits the session-token ledger and request log.
Every job is a DataFrame plan; Python runs only inside Arrow-batched UDFs for
password hashing and inside the stateful streaming operator.
"""

__version__ = "0.1.0"
