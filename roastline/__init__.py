"""roastline: Spark jobs for a shop that buys raw nuts, roasts them and sells them.

The package turns the shop's day-to-day bookkeeping (receipts, roasting batches,
orders, refunds, payroll) into set-based DataFrame jobs that run the same on a
laptop and on a cluster:

* ``roastline.sources``   typed reads of the shop tables, JSON request parsing, writers
* ``roastline.functions`` column expressions shared by the jobs (money, loss, ranking)
* ``roastline.operators`` DataFrame-to-DataFrame operators, one module per business area
* ``roastline.plans``     runnable jobs of ``(spark, tables_dir)`` that read tables and
                          call operators, plus the DuckDB SQL each report is checked with
* ``roastline.streaming`` Structured Streaming versions of the posting jobs
"""

__version__ = "0.1.0"
