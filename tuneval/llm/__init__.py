"""Operators that prepare a text corpus for training a language model.

Each module holds one operator that takes and returns DataFrames, and a job of
``(spark, root)`` that applies it to a table under ``root``:

* ``exact_dedup``      - exact copies, found with counting quotient filters
* ``quality``          - document quality from passages, with learned attention
* ``packing``          - token sequences of fixed length with little padding
* ``passages``         - passages repeated across documents, found with Aho-Corasick automata
* ``toxicity``         - character n-gram classifier with naive Bayes weights
* ``mixing``           - token budgets over a tree of sources
* ``neighbours``       - nearest vectors with one-bit codes
* ``near_duplicates``  - documents that share most of their word n-grams
* ``token_counts``     - token counts kept current under edits
* ``url_rules``        - allow and block rules for hosts and paths
* ``collocations``     - phrases whose words stand together, found with mergeable summaries
* ``prefix_tree``      - the tree of common beginnings of conversations
* ``minhash``          - near copies, found in tables of paired minhashes

Functions of this package that run inside tasks are pickled by value, so executors need no
install of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
