"""objtable: keyed-object tables on Spark.

An object store is seen as tables: an inventory of objects keyed by
``(container_id, name)``, a change feed, an access log, fetched payloads and
bulk transfer commands. The package offers

* ``objtable.operators`` - the five object operators (``ls``, ``cp``, ``mv``,
  ``rm``, ``sync``) over any object table, plus the building blocks the jobs
  share (event folds, gap-based runs, copy chains, sketches);
* ``objtable.sources`` - readers with declared schemas for every table, a
  folder-tree reader and the normalising views (current objects, distinct
  log lines, distinct feed events);
* ``objtable.plans`` - the batch jobs (inventory, access log, change feed,
  transfers, payloads, models), each a function of ``(spark, root)``;
* ``objtable.streaming`` - Structured Streaming jobs over the change feed
  and the access log.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
