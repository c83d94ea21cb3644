"""settlekit: merchant settlement reporting on Spark.

The library folds a payments ledger into per-operation statement lines, cuts
each account's ordered statement into payout batches, reconciles and names the
batches, converts them at the payout's exchange rate and exports one ordered
file per batch.  Every step is a DataFrame-in, DataFrame-out function built on
built-in Spark SQL expressions, so one job covers any number of accounts.
"""

__version__ = "0.1.0"
