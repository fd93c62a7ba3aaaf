"""quarry: taxi, football and shop data pipelines on Spark DataFrames.

Sub-packages:

* :mod:`quarry.sources`   - readers, writers, interval replace, CSV conversion, JDBC
* :mod:`quarry.functions` - column expressions (hashed keys, money, dates, JSON)
* :mod:`quarry.operators` - projections, joins, aggregates, windows, checks
* :mod:`quarry.plans`     - the domain models and whole-flow builds
* :mod:`quarry.streaming` - ride message publish / consume and streaming ingest
* :mod:`quarry.jobs`      - runnable jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
