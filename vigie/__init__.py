"""vigie: company-closure risk analytics on Spark.

The package cleans company-register extracts, turns filed accounts into
financial indicators, reports closures by age, sector, legal form, size and
territory, fits and evaluates survival models, and scores whole portfolios at
one-, two- and three-year horizons. Everything is a DataFrame transformation or
a Spark ML job, so the same code runs on a laptop and on a cluster.

Layout:
    functions/  column expressions (codes, rounding, risk formulas, bands)
    sources/    readers and writers (register CSV text, filings, id lists)
    operators/  DataFrame -> DataFrame building blocks, grouped by theme
    ml/         survival and classification models built on Spark ML
    streaming/  Structured Streaming versions of the ingest and scoring jobs
    plans/      named report and job entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"
