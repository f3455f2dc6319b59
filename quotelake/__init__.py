"""quotelake: stock-quote and forum-mention analytics as Spark DataFrame jobs.

Modules:
  schemas     explicit StructTypes for every input and stored table
  settings    thresholds, windows and switches with their defaults
  session     session builder and per-run scratch folders
  tables      readers for the raw input tables of a table folder
  functions/  column expressions (payload parsing, tickers, rounding, report text)
  operators/  DataFrame -> DataFrame transforms (ingest, analytics, signals, ...)
  sources/    file sources and sinks (quote store, result tables, lists, trending)
  plans/      end-to-end jobs that read a table folder, write results and return them
  streaming/  Structured Streaming forms of quote ingest and mention counting
"""

__version__ = "0.1.0"
