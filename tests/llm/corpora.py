"""Small test corpora covering edge cases. All texts are synthetic."""

import random
import re
import string
from functools import cache

from tokenizers import Tokenizer

from alsoliked.llm.tokenizing import resolve_tokenizer_path
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "It's 3.14159, isn't it?  They'll SAY so.\n\n\nNew   paragraph \n",
    "trailing spaces   ",
    "   leading spaces",
    "café cafe\u0301 ÉTÉ İstanbul ΣΟΦΟΣ \u0301x",
    "日本語\u3000 текст \U0001f600\U0001f600 a\u0558b",
    "no\u00a0 break\u2009 thin \u0085 next\u2028 line \x1c\x1f \x00 nul",
    "before  <|endoftext|>  after<|endoftext|><|startoftext|>\n <|endoftext",
    "a" * 301 + " " + "ab" * 150 + " " + "=" * 257,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row key kept seniority block others score node count length removed".split()
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of (ID, text) with extra columns to catch name clashes."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return make_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)


def random_text(seed, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}-{index}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^ \t-\r]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def by_id(row):
    """Return a sort key that orders rows by ID, nulls last."""
    return row[0] is None, row[0] or 0


@cache
def library(name: str) -> Tokenizer:
    """Load a reference tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the reference tokenizer's token IDs for the full, unchunked text."""
    return library(name).encode(text or "", add_special_tokens=False).ids
