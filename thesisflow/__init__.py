"""Spark jobs for thesis and dissertation metadata.

Submission archives, preservation-inventory exports, public-link feeds, vendor
search responses and vendor catalog files are read into DataFrames; ledgers are
kept current by keyed upserts; records are linked by identifier and title;
embargo dates, MARC 21 catalog records, status reports and outbox tables are
produced as composable DataFrame operations.
"""

__version__ = "0.1.0"
