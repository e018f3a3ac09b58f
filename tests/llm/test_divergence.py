"""Differences between sources against a term-by-term count on small invented texts."""

import collections
import random
import re

from reelhouse.llm.divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, p string"


def expected(rows):
    """The same result, comparing the sources term by term."""
    groups, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in found]
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= 10]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {s: shares(c) for (x, s), c in groups.items() if x == lang}
        whole = shares(sum((c for (x, _), c in groups.items() if x == lang), collections.Counter()))
        for s, p in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode()) for o, q in sources.items() if o != s]
            over = [t for t in kept if groups[lang, s][t] and p[t] > whole[t]]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in over]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_against_term_by_term(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcDEßéñ漢") for _ in range(rng.randint(1, 3))) for _ in range(250)]
    rows = []
    for i in range(400):
        source = rng.choice(["hot"] * 5 + ["a", "b", "Ü", None, "😀", "￿"])
        words_of = words if source == "hot" else words[::2]
        text = "".join(rng.choice(words_of) + rng.choice([" ", "\n", "1", "'", "_", " ", "", ", "]) for _ in range(rng.randint(0, 40)))
        rows.append((i, rng.choice([text] * 20 + [None, "", "12 !"]), rng.choice(["en"] * 3 + ["de", None]), source, "t", "p"))
    rows += [rows[5]] * 30 + [(None, None, "few", "x", None, None), (900, "one two", "few", "y", None, None), (901, "", "few", "z", None, None)]
    rows += [(902, "word " * 5000, "alone", "only", None, None)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert {r.part for r in got} == {"pair", "term"}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
