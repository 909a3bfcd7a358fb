"""tessera: batch reporting and data-engineering jobs written on the Spark DataFrame API.

Sub-packages:

* ``sources``    - readers and writers (CSV, JSON, Parquet, text) and the declared schemas.
* ``functions``  - scalar ``Column`` expressions (text, dates, numbers, labels) and the UDF variants.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks: joins, skew handling, aggregates,
                   scans over ordered data, constraints, sampling, layout and caching.
* ``plans``      - the reporting pipelines (trips, shop, retail, staff, people, inventory, clicks).
* ``streaming``  - Structured Streaming jobs over the clickstream.
* ``generators`` - reproducible synthetic tables built from ``spark.range``.

``python -m tessera <job> --tables <folder> --out <folder>`` runs one job from the command line.
"""

__version__ = "0.1.0"
