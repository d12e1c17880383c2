"""Small test corpora. All texts are synthetic."""

import random
import re

from emberlens.workspace import create_small_df

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

FOREIGN_TEXT = "Это предложение написано на совсем другом языке."
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords\n",
    "It's ÉTÉ, été. J̌ ΟΔΟΣ İstanbul, Straße.",
    "no break em\x1cseparator\u0085next",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 12345 3.14, ... ,. \x00 nul\x00",
    "漢字とかな 😀😀 क़. ́mark",
]

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_NAMES = [
    *(
        "row",
        "key",
        "count",
        "cell",
        "tokens",
        "value",
        "draw",
        "weight",
        "before",
        "total",
        "position",
        "place",
    ),
    *(
        "group",
        "lot",
        "pieces",
        "piece",
        "blocks",
        "parse",
        "verdict",
        "variant",
        "size",
        "component",
        "other",
    ),
    *("bundle", "id", "_salt", "_range", "a.b", "back`tick"),
]


def make_corpus(spark, texts):
    """Create a documents DataFrame from texts, with ids starting at 0, or from (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_NAMES)
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_NAMES)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(num_words, seed, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_text(language, num_words, seed):
    syllables = {
        "aa": ["tha", "ing", "ou", "er", "wh"],
        "bb": ["sch", "ung", "ä", "ei", "ch"],
        "cc": ["ción", "ñ", "os"],
    }
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )
