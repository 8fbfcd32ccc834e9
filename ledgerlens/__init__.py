"""ledgerlens: portfolio analytics over brokerage transaction exports, on Spark.

Every job is a lazy DataFrame transformation: a transaction export and a table of
daily closes go in, and cleaned ledgers, daily holdings, valued holdings, daily
portfolio history, returns and reports come out, for any number of accounts at once.
"""

__version__ = "0.1.0"
