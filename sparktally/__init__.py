"""sparktally: word counts and movie-rating reports as PySpark DataFrame jobs.

Modules:

* ``sources``   readers and writers (text lines, ``::`` files, TSV, CSV);
* ``functions`` column expressions (tokenizers, exact statistics, parsing);
* ``operators`` reusable DataFrame operators (joins, group statistics,
  pivots, top-k, token tables);
* ``plans``     the jobs and reports built from them;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
