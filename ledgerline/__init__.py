"""ledgerline: sales analytics for a wholesale and retail supplier, on Spark.

The library turns landed order data (customer records, order headers and
order lines as they arrive from daily exports, with their defects) into clean
tables, a sales fact, business queries, workbook reports and dashboard
measures.  Every job is a lazy DataFrame plan, so Catalyst prunes columns,
pushes filters into the Parquet scans and picks join strategies, and the same
code runs on a laptop or on a cluster.

Layout:
  sources/    reading landed tables, CSV/Parquet/JSON sinks, catalog tables
  functions/  scalar Column helpers (money rounding, exact ratios, city text,
              month labels, compact rupee labels, line arithmetic)
  operators/  reusable DataFrame operators (cleaning, validation, joins and
              facts, ranking, sampling, baskets, sketches)
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming versions of the ingest and running totals
"""

__version__ = "0.1.0"
