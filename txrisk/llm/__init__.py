"""Operators that turn raw text, web pages and embeddings into training data for language models.

Documents require `doc_id` and `text` columns, pages `url` and `html`, and vectors `vec_id` and
`embedding`. Extra columns are allowed. Operators that add columns to their input overwrite
existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
