"""ledgerspark: payment-bill analytics on Apache Spark.

Bill exports are parsed, their transaction numbers hashed, the rows cleaned
and loaded into a star schema (categories, merchants, facts), merchants are
categorized by ordered keyword rules with a language-model fallback, rule
sets are rebuilt from model proposals, and spending reports are computed.
Every operator takes and returns DataFrames; nothing is collected to the
Spark driver except bounded metadata (row counts of small dimensions,
per-partition counts).
"""

__version__ = "0.1.0"
