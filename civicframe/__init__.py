"""civicframe: Spark jobs for administrative school data and superintendent surveys.

The library cleans published report exports, decodes privacy-suppressed and
censored values, reconciles districts with their administrative units, rolls
metrics up into wide profiles and tabulates multi-select and Likert survey
questions.  Everything is a plain function over Spark ``Column`` or
``DataFrame`` objects, so Catalyst plans the whole job and the same code runs
on a laptop or on a cluster.

Sub-packages:

* ``functions`` - ``Column -> Column`` helpers (parsing, rounding, recoding).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (joins, windows,
  reshaping, imputation, survey tabulation).
* ``sources``   - readers and writers (tables, CSV, report exports, workbooks,
  statistical-package files).
* ``plans``     - the end-to-end jobs, each ``job(spark, root) -> DataFrame``.
* ``streaming`` - incremental loads: survey intake and report arrival.
"""

__version__ = "0.1.0"
