"""Text corpus preprocessing for language model training.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. All operators process
full documents and follow these conventions:

* Null text is treated as an empty string, and empty input produces an empty result.
* Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
* Each operator documents how it handles null and duplicate ids.

Nothing else in the library imports this package.
"""

from lendflow.session import pickle_module_by_value

pickle_module_by_value(__name__)
