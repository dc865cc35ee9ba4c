"""reportkit: Spark-native building blocks for business reporting.

The package turns raw sales, stock, account and landing-folder tables into
reporting outputs: calendar and fiscal date dimensions, time-intelligence
measures (trailing and to-date totals, growth, CAGR, moving averages),
inventory days on hand, data-quality checks, summaries, and bulk JSON, XML
and file jobs.

Layout:

* ``functions``  -- ``Column`` expressions (date parts, fiscal rules, safe ratios).
* ``operators``  -- DataFrame -> DataFrame transforms, one module per concern.
* ``sources``    -- table, file, JSON and XML readers.
* ``streaming``  -- Structured Streaming jobs with checkpointed progress.
* ``plans``      -- named reporting jobs of ``(spark, base_dir)`` that read the
  raw tables under ``base_dir`` and return a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
