"""Made-up similar texts and a brute-force comparison of all their pairs."""

from __future__ import annotations

import random


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows, min_percent=75):
    """(doc_id, number of shingles, smallest doc_id of the component) of every row."""
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= min_percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return sorted((d, len(sets[i]), min(groups[root(i)])) for i, (d, _) in enumerate(rows))


def similar_texts():
    """Made-up texts: chains of edits, exact copies, shared passages, short and empty texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        text = [draw.choice(words) for _ in range(draw.randint(30, 120))]
        for _ in range(9):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(words)
    for _ in range(60):  # copies of one text, each changed on its own, so that many are linked only to some others
        copy = list(text)
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append(" ".join(copy))
    passage = " ".join(draw.choice(words) for _ in range(60))
    rows += [passage + " " + " ".join(draw.choice(words) for _ in range(25)) for _ in range(15)]
    rows += ["", None, " \n\t", "one two", "ONE  two", "one two three four five", "É one two three four", "é one two three four", "x " * 4000]
    draw.shuffle(rows)
    return list(enumerate(rows, start=3))
