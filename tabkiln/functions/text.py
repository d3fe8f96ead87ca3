"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, trim

# Unicode character classes; the JVM's own \s and \w only cover ASCII.
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD = r"\p{L}\p{N}_"


def clean_text(text: Column) -> Column:
    """Lowercase the text, strip URLs and punctuation, and collapse whitespace. Null becomes ''."""
    lowercased = lower(coalesce(text, lit("")))
    stripped = regexp_replace(lowercased, f"http[^{SPACE}]+|[^{WORD}{SPACE}]+", "")
    return trim(regexp_replace(stripped, f"[{SPACE}]+", " "))
