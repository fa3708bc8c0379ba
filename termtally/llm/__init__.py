"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* an operator preserves all input rows and columns, and appends its output columns;
* an output column replaces an input column of the same name, and no other names are reserved;
* null text is treated as an empty string, and null ids sort last;
* rows with the same id and text are treated as one document, and all get the same result;
* empty input produces an empty result with the usual output schema.
"""

from pyspark import cloudpickle

import termtally

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(termtally)
