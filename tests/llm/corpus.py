"""Small synthetic corpora for tests, including deliberate edge cases."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = (
    "an ble ch do ea er ga ha in ja ke lo mi nd ou qua re sh ti ue vo wh é ñ ü".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic text, with a few stop words and a long-tail vocabulary."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]
        for _ in range(n_words)
    ).rstrip()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z only, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `collect_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


# Covers null and empty text, ASCII and Unicode whitespace, a very long text and word, and null, negative and duplicate IDs.
EDGE_CASE_DOCS = [
    (100, None),
    (101, ""),
    (102, " \t\r\n\v\f "),
    (103, "no\xa0break\u2003and\x1cother\x85spaces\x00 İSTANBUL ÀB 文字 \U0001f600"),
    (104, generate_text(104, 30_000)),
    (105, "x" * 70_000),
    (None, generate_text(106, 60)),
    (None, generate_text(107, 60)),
    (108, generate_text(108, 60)),
    (108, generate_text(108, 60)),
    (109, generate_text(109, 60)),
    (109, generate_text(110, 60)),
    (-5, "One"),
]
