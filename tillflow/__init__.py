"""tillflow: incremental sales analytics on Spark.

The library turns a shop's sales feed into analysed tables:

* ``sources``   - read landed tables, decode API response pages, JSON lines, JDBC.
* ``functions`` - column expressions (exact decimal rounding, ISO time parsing, keys, record rules).
* ``operators`` - DataFrame -> DataFrame building blocks (batch checks, keyed upserts, cursors,
  star-schema models, quality checks, histories, audits, sketches).
* ``plans``     - jobs of (spark, root) that read the landed tables, run the operators, write results.
* ``streaming`` - Structured Streaming versions of the ingestion and upsert jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
