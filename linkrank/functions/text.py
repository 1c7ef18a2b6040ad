"""String helpers that Spark's built-in functions lack."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    transform,
    translate,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def transform_segments(
    text: Column, segment_pattern: str, transform_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``transform_fn`` to each match of ``segment_pattern``. The matches must cover all of ``text``.

    Unlike chained replacements, this never reprocesses its own output.
    """
    segments = regexp_extract_all(text, lit(segment_pattern), 0)
    return array_join(transform(segments, transform_fn), "")
