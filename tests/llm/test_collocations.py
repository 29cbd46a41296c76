"""Phrases and their scores against a plain count of all runs of words."""

import collections
import random
import re

from tuneval.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def strongest(rows, least, top):
    """The same result from dictionaries."""
    counts, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    frequent = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    hidden = {(lang, p[i:i + n]) for (lang, p), a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
              if a >= counts[lang, p[i:i + n]]}
    out = collections.defaultdict(list)
    for (lang, p), a in frequent.items():
        cuts = [(1000 * a * total[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        if (lang, p) not in hidden:
            out[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
            for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])}


def test_collocations(spark):
    """Made-up texts with a few common words, phrases that recur, and odd rows."""
    rng = random.Random(3)
    words = ["la", "La", "a", "b", "c", "é", "d e", "\U0001f600", "x-y"]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(rng.randint(0, 120)))
              + "new york city hall" * (i % 3), rng.choice(["fr", "en", "und", None, "a long language name"])) for i in range(150)]
    texts += [(None, "en"), ("", None), (" \n.", "fr"), ("solo " * 3000, "fr"), ("one", "xx")] + texts[:20]
    docs = spark.createDataFrame([(i, t, lang, 5, "p") for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(4)
    for least, top in ((10, 2000), (3, 25)):
        found = {tuple(r) for r in collocations(docs, least, top).collect()}
        assert found == strongest(texts, least, top)
    assert collocations(docs.limit(0)).collect() == []
