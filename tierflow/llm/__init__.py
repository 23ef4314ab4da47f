"""Build training data from a web crawl: extract, filter, scan, deduplicate, mix and tokenize.

Documents have an integer `doc_id`, a `text` and a `source`; pages have a `page_id`, a `url` and
`html`. Operators select only the columns they need, so extra columns cannot cause name collisions.
Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
