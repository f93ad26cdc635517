"""Made-up texts, and plain versions of what the text operators compute."""

from __future__ import annotations

import random


def made_up_texts(seed: int, n: int, letters: str = "ab") -> list[str | None]:
    """Texts over few words, so that passages repeat often; some are NULL, empty or very short."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.choice((1, 1, 2))))
    texts = [rng.choice((" ", "\n ")).join(word() for _ in range(rng.choice((0, 1, 3, 12, 60)))) for _ in range(n)]
    return [*texts, None, "", " ", "é  ü", texts[0], "a " * 3000]


def without_repeats(texts, unit, window):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        units = unit.split((text or "").encode())
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            content = tuple(units[at : at + window])
            if content in seen:
                gone[at : at + window] = [True] * window
            seen.add(content)
        kept = [u for u, g in zip(units, gone, strict=True) if not g]
        out[i] = (len(units), sum(gone), unit.join(kept) if isinstance(units, list) else bytes(kept))
    return out


def components(texts, words, percent):
    sets = []
    for text in texts:
        units = (text or "").encode().lower().split()
        sets.append({tuple(units[i : i + words]) for i in range(max(1, len(units) - words + 1))} if units else set())
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}
