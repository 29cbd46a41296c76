"""tuneval: Spark jobs for the data work around adapting a question/answer language model.

The package turns landed question/answer rows into chat-formatted, tokenized, response-masked
training data; audits and lands judge calls; keeps per-case metric scores; and compares
evaluation runs (summaries, triage, best and worst cases, deltas and a verdict).

Layout:

* ``sources``   - table readers with explicit schemas, file readers and writers (sinks).
* ``functions`` - column expressions (white space, rounding, seeded keys, judge replies).
* ``operators`` - DataFrame -> DataFrame building blocks shared by the jobs.
* ``plans``     - the named jobs, each a function of ``(spark, root)``.
* ``streaming`` - Structured Streaming jobs that keep tables current as rows arrive.
* ``backends``  - judge clients and tokenizers used inside tasks.
"""

__version__ = "0.1.0"

__all__ = ["session", "__version__"]
