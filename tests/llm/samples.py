"""Invented texts for the tests: sentences of made-up words, repeatable by seed."""

from __future__ import annotations

import random


def sentence(seed: int, words: int = 60, syllables: str = "ka lo mi ren tu sha vel dor pi an") -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def edited(text: str, every: int) -> str:
    """``text`` with each ``every``-th word replaced."""
    return " ".join(f"x{i}" if i % every == every - 1 else w for i, w in enumerate(text.split()))
