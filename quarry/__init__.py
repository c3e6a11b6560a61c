"""quarry: web-search log and title-list analytics on Apache Spark.

Packages:

* ``quarry.functions`` - column expressions (tokenisers, day and week
  labels, initial buckets, percentages);
* ``quarry.sources`` - typed tables, raw-line parsing and validation, text
  readers and writers;
* ``quarry.operators`` - reusable relational building blocks (grouped
  counts, shares, distributed ranking and top-k, graph iterations);
* ``quarry.plans`` - the analyses themselves, as DataFrame to DataFrame
  functions;
* ``quarry.streaming`` - the same analyses maintained over arriving files;
* ``quarry.jobs`` - one runnable entry point per analysis over a folder of
  Parquet tables (``python -m quarry <analysis> <folder>`` runs one);
* ``quarry.programs`` - text-in, text-out command-line programs over raw log
  and title files.
"""
