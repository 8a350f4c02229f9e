"""kestrel: rare-event (card fraud) scoring, evaluation and monitoring on Spark.

The package is organised by what the code touches:

* ``sources``   – reading labelled tables, raw CSV uploads, topic dumps and request logs
* ``functions`` – column expressions (validity, scores, JSON typing, bucketing)
* ``operators`` – DataFrame-in, DataFrame-out operators (validation, splits, metrics,
  drift, monitoring, model selection, training)
* ``streaming`` – the same operators on Structured Streaming inputs
* ``plans``     – named jobs that read the tables of a folder and return a result
"""

__version__ = "0.1.0"
