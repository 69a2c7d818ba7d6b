"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SYLLABLES = ["ta", "ri", "mo", "len", "ku", "sha", "ve", "dor", "pi", "nau"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def odd_texts(rng: random.Random) -> list[str | None]:
    """Texts that break careless code: nulls, blanks, control characters, other scripts, one very long word."""
    return [None, "", " \n\t ", "one", "two words", "A b\x0bc\x0cd\re", " wide space é É ß", "日本語 テキスト 😀 " * 30,
            "x" * 5000, "aa " * 700, "a" * 450, "line\nline\n\nline\n", "İstanbul ΣΑΣ 12,5 it's. ...", sentence(rng, 9000)]


def documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Random texts, exact and near copies, shared passages and odd texts, over a few sources (one null)."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 300)) for _ in range(n)]
    for i in range(0, n, 10):
        texts.append(texts[i])
        near = texts[i].split()
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
        texts.append(sentence(rng, 20) + " " + passage + " " + sentence(rng, 20))
    texts += odd_texts(rng)
    rng.shuffle(texts)
    sources = ["web", "books", "Code", "ünï", None]
    return [(i, t, "en", rng.choice(sources + ["web"] * 3), len(t or "")) for i, t in enumerate(texts)]
