"""ledgerwatch: transaction-monitoring analytics on Spark.

Turns landed bank-transfer feeds into a deduplicated transaction fact, per-account daily
behaviour features over rolling 7, 30 and 90-day windows, an incrementally maintained
serving feature table and an explainable risk score, with data-quality checks and
refresh audits along the way. Every step is a DataFrame function built from Spark's own
operators, so Catalyst plans whole chains together.
"""

__version__ = "0.1.0"
