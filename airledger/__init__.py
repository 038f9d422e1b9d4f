"""airledger: a Spark engine for hourly air-quality readings.

Landed CSV readings are validated into an append-only raw layer, cleaned, flagged and
classified into an analytics layer, rolled up per station and day, audited and verified, in
batch runs or as a Structured Streaming job; dashboards and analyses run on the layers.
"""

__version__ = "0.1.0"
