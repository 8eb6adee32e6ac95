"""tripyard: Spark jobs that turn raw taxi-trip files into analysis-ready tables.

Subpackages:

* ``sources``   - CSV (header-named, typed, UTF-16), monthly files by era, JDBC, table folders
* ``sinks``     - partitioned Parquet appends, file-count control, legacy layout
* ``functions`` - strict text parsers and trip-domain column expressions
* ``operators`` - DataFrame operators: conform, harmonise, dedupe, sketches, graphs, models
* ``plans``     - end-to-end jobs and reports over the trip and product tables
* ``streaming`` - landing-zone and monthly-file streams with checkpointed progress
"""

__version__ = "0.1.0"
