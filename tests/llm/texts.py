"""Small invented documents, with the odd rows that every operator must take."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, row long, h long, key string, maybe string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def invented(seed=3, rows=120):
    """Texts of made-up words: copies, near copies, shared lines, nulls, blanks and a long one."""
    rng = random.Random(seed)
    names = ["".join(rng.choices("abcdeéüß日", k=rng.randint(2, 7))) for _ in range(400)]
    passage = "\n".join(" ".join(rng.choices(names, k=30)) for _ in range(3))
    texts = []
    for i in range(rows):
        words = rng.choices(names, k=rng.choice([0, 1, 2, 5, 40, 60, 90]))
        if i % 5 == 1 and texts:
            words = (texts[-1] or "x").split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(names)
        texts.append(" ".join(words) + ("\n" + passage if i % 7 == 0 else ""))
    texts += [None, "", " ", "\n\n", "ABC É", "abc É", "abc é", None, " ".join(rng.choices(names, k=20_000)), "a  b\t c", "<s> x ▁ y"]
    ids = [*range(10, 10 + len(texts)), 10, None]
    texts += [texts[0], "no id"]
    return list(zip(ids, texts))


def frame(spark, rows):
    """Documents with further columns, some named as an operator might name its own."""
    return spark.createDataFrame([(i, t, "xx", "s", 1, 2, "k", None) for i, t in rows], SCHEMA)


def near_groups(rows, size, percent):
    """``(id, shingles, component)`` of each row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return [(i, len(s), least.get(g) if s else i) for (i, _), s, g in zip(rows, sets, group)]
