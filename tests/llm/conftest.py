import random

import pytest


@pytest.fixture()
def invented():
    """Invented words, the same in each run."""
    draw = random.Random(7)
    return lambda n: " ".join("".join(draw.choice("abcdefghijklm") for _ in range(6)) for _ in range(n))
