"""feedscope: search and analytics over a feed reader's article library, on Spark.

Every public function maps DataFrames to DataFrames (or Columns to Columns) so
that Catalyst plans the whole job: filters reach the Parquet scan, unused
columns are pruned and aggregates run partially before each shuffle.

Subpackages
-----------
sources    table schemas, readers and writers
functions  column expressions: tokens, dates, labels, HTML text, snippets
operators  filters, matchers, postings, aggregates, content, lookups, records
plans      user-facing queries (search, recent reads, top feeds, ...) and jobs
streaming  incremental versions of the counts, postings and alerts
"""

__version__ = "0.1.0"
