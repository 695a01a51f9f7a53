"""Sample texts and tables for the corpus tests. All texts here are synthetic."""

import base64
import os
import random
import zlib
from pathlib import Path

import tiktoken

from meterworks.llm.tables import resolve_tokenizer_path
from meterworks.runtime import create_small_dataframe

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Pre-tokenisation regex used with the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Synthetic edge cases: blank text, control characters, unusual whitespace, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !!! ...",
    "It's  they'RE\n\n  we'll   \n go ",
    "nul\x00inside \x1c\x1f separators\x7f",
    "no\u00a0break \u2003 em\u3000 wide \u0085 next\u2028line \u200b",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE e\u0301 \u0301x ﬁn Ⅷ ½",
    "漢字かな交じり文 한국어 🙂👩\u200d👩\u200d👧 عربى हिन्दी",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 3001,
    "ab" * 700 + " " + "=" * 999,
]

# Names that the operators use for output or intermediate columns, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "id group label key document positions shard given result salt text_hash size count kept found cluster site "
    "_fields _found _document _result _features _lines _findings _cleaned Features a.b"
).split()


def documents(spark, texts, ids=None, sources=None, langs=None):
    """Create a documents DataFrame coalesced to three partitions. IDs default to a sequence starting at 0."""
    n = len(texts)
    columns = (
        ids or range(n),
        texts,
        langs or [None] * n,
        sources or [None] * n,
        [t and len(t) or 0 for t in texts],
    )
    return create_small_dataframe(
        spark, zip(*columns, strict=True), DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df, *output_columns):
    """Add any missing ``CONFLICTING_COLUMNS`` and ``output_columns``, filled with the sentinel value "mine"."""
    names = [
        name
        for name in (*CONFLICTING_COLUMNS, *output_columns)
        if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def keeps_clashing_columns(row):
    return all(row[name] == "mine" for name in CONFLICTING_COLUMNS)


def collect_by_doc_id(df, *columns):
    """Collect the given columns, ordered by ``doc_id``."""
    sorted_rows = sorted(df.collect(), key=lambda row: row["doc_id"])
    return [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in sorted_rows
    ]


def generate_random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 12)))
        for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences that mix random words with English stop words."""
    words = [
        rng.choice([word, *rng.sample("the of and to a in is it".split(), 1)])
        for word in generate_random_words(rng, n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality test text by deliberately corrupting synthetic prose."""
    words = prose(rng, n_words).split()
    variants = (
        " ".join(word + rng.choice(["###", "$$$"]) for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join([words[0]] * n_words),
    )
    return rng.choice(variants)


def get_table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
