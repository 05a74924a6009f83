"""Spark-native reporting for a charity's bank ledger.

Landed bank-transaction pages and a chart of accounts become an enriched,
classified ledger; report jobs over it answer the questions of the summary,
annual report, Gift Aid and forecast pages, as DataFrame-in, DataFrame-out
functions built from Spark's own expressions, joins, aggregates and windows.
"""

__version__ = "0.1.0"
