"""Small synthetic corpora for tests."""

import re
from random import Random

import numpy as np

# Extra input columns whose names collide with columns that the operators create.
CONFLICTING_COLUMNS = (
    "ids",
    "size",
    "shard",
    "block",
    "key",
    "row",
    "n_words",
    "kept",
    "fingerprint",
    "odd.name",
)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(
    f"`{n}` int" for n in CONFLICTING_COLUMNS
)
SYLLABLES = "ka lo mi ré sun tor ül ve wa zi The Ón".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    " It's 12 o'clock,\n\n  e.g. a b  c <|endoftext|>  <|endoftext|>x 'll",
    "İstanbul ΟΔΟΣ é ́ ǅ ß ﬁ 日本語のテキスト 🙂🙂 \x00 \x1c end. ",
    "a" * 300,
)


def generate_prose(rng: Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"]) for word in words
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(value: bytes) -> list[int]:
    return np.frombuffer(value, "<u4").tolist()


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return (doc_id, text, lang, source, *range(len(CONFLICTING_COLUMNS)))


def make_edge_case_documents() -> list[tuple]:
    """Build documents with duplicate texts and rows, a shared passage, a long text, and edge-case texts and IDs."""
    rng = Random(1)
    texts = [generate_prose(rng, rng.randint(20, 300)) for _ in range(40)]
    passage = generate_prose(rng, 60)
    texts += [
        texts[0],
        texts[0],
        texts[1] + " more",
        f"{texts[2][:200]} {passage}",
        f"{passage}\n{generate_prose(rng, 80)}",
    ]
    texts += [generate_prose(rng, 20_000), "la " * 90, *EDGE_CASE_TEXTS]
    rows = [
        document(
            3 * index,
            text,
            rng.choice(["en", "de", None]),
            rng.choice(["web", "web", "books", None]),
        )
        for index, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[5],
        document(None, generate_prose(rng, 70)),
        document(-(2**62), generate_prose(rng, 70)),
    ]


def as_multiset(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
