"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Unless an operator documents otherwise, null
text is treated as empty, empty input produces an empty result, and unused columns may have any
name.
"""

from tailrace.session import register_pickle_by_value

register_pickle_by_value(__name__)
