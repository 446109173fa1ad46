"""loom: graph, text and model-data jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   - readers that turn raw tables and files into typed DataFrames,
                  and the sinks that write results back out.
* ``functions`` - ``Column -> Column`` helpers (tokenizing, arrays, images, hashing).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (graph, ranking,
                  vocabularies, metrics, linear models, image batches).
* ``plans``     - end-to-end jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
