"""chronodim: type-2 employee history, hours facts, a calendar and workforce measures on Spark.

The library is a set of DataFrame-to-DataFrame functions:

* ``operators``  - the building blocks: event cleaning, dense surrogate keys, SCD2 builds,
  point-in-time joins, the calendar, measures and history reports.
* ``sources``    - typed schemas, table reads and idempotent writes, timesheet CSV parsing.
* ``functions``  - column expressions (ISO weeks, Easter, pt-BR names, safe ratios).
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``: loads, refreshes, reports.
* ``streaming``  - Structured Streaming versions of the dimension and hours loads.
* ``models``     - the termination-risk model (Spark ML).
* ``settings``   - the Spark settings the jobs are designed around, sized from the core count.
"""

__version__ = "0.1.0"
