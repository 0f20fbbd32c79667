"""Preparation of text corpora for training language models: filtering, deduplication, decontamination and packing.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column,
and follows these rules:

* It returns one row per input row, with all input columns. An added column replaces an existing one of the same name.
* Null text is treated as empty, but remains null in the output. Texts are never truncated on read.
* Rows with the same id and text are treated as one document and all receive the same result.
* Rows with a null id are excluded from cross-document comparison. They are neither duplicates nor originals.
* Empty input produces an empty result with the normal output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
