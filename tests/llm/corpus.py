"""Small test corpora. All words and documents are synthetic."""

import random
from itertools import product

import pyarrow as pa

FUNCTION_WORDS = {
    "en": "the the the of of and and to a in is that it was".split(),
    "de": "der der die die und und in den von zu das mit sich".split(),
}
_SYLLABLES = "ka lo mi ren tu sal vor bi nes da pol ur".split()
VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "nul\x00inside and\xa0no-break space",
    "emoji 🌾🌾 and ÉCOLE école 漢字 ▁mark",
    "a\n\na\n \na\n \n",
    "<s> <|endoftext|> </s> it's <0x41>",
    "x" * 30_000,
    "la " * 20_000,
]


def make_prose(seed, n_words: int, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words are function words of `lang`."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = rng.choice(FUNCTION_WORDS[lang] if rng.random() < 1 / 3 else VOCABULARY)
        words.append(word.title() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def replace_words(text: str, n_changes: int, seed) -> str:
    """Replace `n_changes` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{rng.getrandbits(30):x}"
    return " ".join(words)


def make_documents(spark, texts, **columns):
    """Create a two-partition DataFrame from `texts`, given as a list or a dict keyed by id."""
    ids = list(texts) if isinstance(texts, dict) else range(len(texts))
    values = list(texts.values()) if isinstance(texts, dict) else texts
    base_columns = {
        "doc_id": pa.array(columns.pop("doc_id", ids), pa.int64()),
        "text": pa.array(values, pa.string()),
        "lang": pa.array(columns.pop("lang", ["en"] * len(values)), pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).repartition(2)


def with_clashing_columns(df, *names: str):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))
