"""storelens: store sales and product review analytics on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``storelens.operators``),
column expressions (``storelens.functions``), table readers and writers
(``storelens.sources``), Structured Streaming jobs (``storelens.streaming``) and
end-to-end jobs that read a folder of tables and return a result
(``storelens.plans``).
"""

__version__ = "0.3.0"
