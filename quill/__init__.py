"""quill: text and message analytics as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

* ``functions`` -- Column expressions (tokenizers, white space, UTF-8, JSON checks).
* ``sources`` -- readers for tables, raw text files and message streams.
* ``operators`` -- DataFrame -> DataFrame transforms (counting, routing, records, messages).
* ``streaming`` -- Structured Streaming jobs and their sinks.
* ``plans`` -- ready-made jobs taking ``(spark, folder)`` that read the named tables of a folder.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in tasks (the JSON check, row logging, file probes) are
# shipped with the job by value, so executors need no installed copy of quill.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
