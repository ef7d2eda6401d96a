"""Customer–merchant transaction analytics on Spark.

Subpackages:

* ``sources`` — table readers, delimited-text readers, writers;
* ``functions`` — column expressions;
* ``operators`` — DataFrame building blocks (affinity, baskets, matrices, ...);
* ``plans`` — jobs of ``(spark, data_dir)`` that read the tables and compose operators;
* ``streaming`` — Structured Streaming jobs over landed feed files.
"""

__version__ = "0.1.0"
