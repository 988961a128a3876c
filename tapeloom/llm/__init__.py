"""Operators that turn raw text into training data for language models.

The rest of the library does not depend on this package. Its operators take document DataFrames with
a ``doc_id`` (bigint), a ``text`` and any number of other columns. An added column overwrites an existing
column of the same name; all other columns pass through, regardless of their names. Each text is
processed in full by a single task, whatever its length, and empty input produces empty output. Inputs
may be evaluated more than once, so they must be deterministic.
"""

from tapeloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
