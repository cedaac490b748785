"""tillroll: a retail sales warehouse built on Spark DataFrames.

The library loads landed CSV deliveries into typed tables, keeps a sales
history current with upserts and streaming merges, answers point-in-time and
clone questions from a change log, audits keys, and runs a catalogue of
revenue reports over a star schema (sales fact with customer, product,
branch and date dimensions).

Every job is a plain Spark plan: Catalyst prunes columns and pushes filters
into the Parquet scans, fact tables are aggregated by their foreign key
before they meet a dimension, and nothing larger than a scalar or a bounded
list reaches the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
