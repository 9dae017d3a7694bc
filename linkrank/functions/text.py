"""Tokenising, link cleaning and bucketing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, line feed,
# carriage return and form feed.  Vertical tab and no-break space belong to
# words.
WORD_PATTERN = "[^ \\t\\n\\r\\f]+"

# Link lines separate titles by runs of spaces and tabs.
LINK_PATTERN = "[^ \\t]+"

# The tag that opens every link line.
LINK_TAG = "MAIN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the words of a text, in order; empty for NULL or blank text."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    return F.size(tokens(text)).cast("long")


def link_tokens(main: Column | str) -> Column:
    """Raw links of a link line in order, repeats kept, tag and empty tokens dropped."""
    raw = F.regexp_extract_all(F.coalesce(_col(main), F.lit("")), F.lit(LINK_PATTERN), 0)
    return F.array_remove(raw, LINK_TAG)


def clean_links(raw: Column, title: Column | str) -> Column:
    """Distinct links without the page's own title, in code-point order."""
    return F.array_sort(F.array_distinct(F.array_remove(raw, _col(title))))


def alpha_bucket(key: Column | str, n_buckets: int) -> Column:
    """Bucket of a key by its first letter: a-z spread over buckets 0..n-2, the rest last.

    With n buckets a letter c goes to floor((n - 2) * (c - 'a') / 25); digits,
    punctuation, accented and non-Latin letters and the empty key go to n - 1.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    if n_buckets == 1:
        return F.lit(0)
    first = F.substring(fold_case(F.substring(_col(key), 1, 1)), 1, 1)
    code = F.ascii(first)
    letter = F.floor(F.lit(n_buckets - 2) * (code - 97) / 25).cast("int")
    return F.when(first.rlike("^[a-z]$"), letter).otherwise(F.lit(n_buckets - 1))


def fold_case(text: Column | str) -> Column:
    """Full Unicode lower-casing, whatever the machine's language (final sigma, dotted I)."""
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def hash_shard(key: Column | str, n_shards: int) -> Column:
    """Shard of a key from a seeded 64-bit hash: stable across runs and inputs."""
    return F.pmod(F.xxhash64(_col(key)), F.lit(n_shards)).cast("int")
