"""Query plans over stored tables, and the standalone jobs that publish them.

Every public function here takes ``(spark, base)`` where ``base`` is the
folder holding the input tables as ``<name>.parquet``, and returns a
DataFrame.  The ``*_job`` functions also write their tables.
"""
