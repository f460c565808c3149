"""Small test corpora. All texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases for text splitting: unusual whitespace, non-Latin scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "it's  two   spaces, don't\n\n\nstop.\n x\nx\n",
    "no\u00a0 break\u2003 space\u3000 here\u0085 and\u2028\nthere",
    "e\u0301 ΟΔΟΣ. İstanbul 日本語 のテキスト 😀 😀, \x00 \x1c end",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>, <|endofte",
    "1234, 5.6 'll 's' ...!? a.b,c",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words over an alphabet."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.randint(0, 1))
    return words


def make_documents(spark, texts, n_partitions=3):
    """Build a documents DataFrame with sequential doc_ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(
        n_partitions
    )


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))
