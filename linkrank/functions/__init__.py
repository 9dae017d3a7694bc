"""Column expressions shared by the operators; all are Spark built-ins."""

from linkrank.functions.text import (
    alpha_bucket,
    clean_links,
    hash_shard,
    link_tokens,
    token_count,
    tokens,
)
from linkrank.functions.timestamps import (
    Cutoff,
    parse_cutoff,
    parse_ts,
    ts_fault,
    valid_ts_text,
)

__all__ = [
    "Cutoff",
    "alpha_bucket",
    "clean_links",
    "hash_shard",
    "link_tokens",
    "parse_cutoff",
    "parse_ts",
    "token_count",
    "tokens",
    "ts_fault",
    "valid_ts_text",
]
