"""Documents made up for the tests, odd ones included, and plain helpers to compare results with."""

from __future__ import annotations

import random

SYLLABLES = {"en": "the ing and ion er ed th ou st ly", "fr": "eau que ment tre oi ez ai ux le é", "de": "sch ung ein cht der ver keit ß ü en"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, row string, _sha string, id string"


def sentence(r: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(words))


def documents(spark, count: int = 150, seed: int = 1):
    """Invented prose with copies, near copies, nulls, repeated rows and columns whose names operators use too."""
    r = random.Random(seed)
    texts = [(sentence(r, lang, r.randint(1, 120)), lang) for lang in r.choices(list(SYLLABLES), k=count)]
    texts += [texts[i % 5] for i in range(60)]  # copies
    texts += [(t.replace(" ", r.choice(["  ", "\n", " \t"]), 3), lang) for t, lang in texts[:20]]  # other white space
    texts += [(t + " again", lang) for t, lang in texts[:40]]
    texts += [(None, "en"), (None, None), ("", "fr"), ("   \n\t", "de"), ("7 8 !", None), ("word", None), ("\x1f\x85\xa0 x", "en"), ("A b C", "en"), ("\n" * 500, "en")]
    texts += [(sentence(r, "en", 30_000), "en"), ("x" * 200_000, "de"), ("é😀 " * 3000, "fr")]
    rows = [(i, t, lang, f"s{r.choice([0, 0, 0, 1, 2, 3, 4])}" if i % 17 else None, len(t or ""), "k", "9", "r", "s", "i") for i, (t, lang) in enumerate(texts)]
    rows += [rows[3], rows[3], (None, *rows[5][1:]), (None, *rows[5][1:]), (None, None, None, None, None, None, None, None, None, None)]
    r.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(7), rows


def groups(count: int, links) -> list[int]:
    """For each item the first item of its group."""
    root = list(range(count))

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(count)]
