"""Small invented corpora with repeats, odd rows and clashing extra columns."""

import random

WORDS = "river stone ämne Δοκός light of the a to map 7 x-ray don't forest, TREE Tree".split()


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(words))


def corpus(seed: int = 1, size: int = 60) -> list[tuple[int, str | None]]:
    """Ids and texts: copies, near copies, shared passages, long runs, NULL, empty and blank texts."""
    rng = random.Random(seed)
    passage = prose(rng, 70)
    rows: list[tuple[int, str | None]] = [
        (0, None), (1, ""), (2, " \n\t "), (3, "word"), (4, "the " * 130), (5, "the " * 300), (6, "a b " * 90),
        (7, "b a " * 70), (8, "one\x0btwo\x0cthree\x1cfour five"), (9, "solo" * 3000),
    ]
    while len(rows) < size:
        kind, number = rng.randrange(5), 10 * len(rows) + rng.randrange(9)
        known = [text for _, text in rows if text and len(text) > 300]
        if kind == 0 and known:
            rows.append((number, rng.choice(known)))
        elif kind == 1 and known:
            words = rng.choice(known).split(" ")
            words[rng.randrange(len(words))] = "edited"
            rows.append((number, " ".join(words)))
        elif kind == 2:
            cut = rng.randrange(25)
            rows.append((number, f"{prose(rng, rng.randrange(40))}{passage[cut:]}{prose(rng, rng.randrange(40))}"))
        else:
            rows.append((number, prose(rng, rng.randrange(1, 260))))
    rng.shuffle(rows)
    return rows
