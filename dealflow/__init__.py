"""dealflow: sales-pipeline analytics as Spark DataFrame jobs.

The library reads a deals fact table (one row per deal as inserted), two
dimensions (products, accounts), raw insert batches and the report API's
request log, and computes the pipeline reports a revenue team looks at:
totals by region and product, the trailing-month panel, snapshots for the
dashboard, data-quality audits, loads of raw insert batches, and streaming
forms of the load and the running totals.

Every job is a function from DataFrames (or table paths) to a DataFrame;
Spark plans and runs the work.
"""

__all__ = ["schemas", "session"]
