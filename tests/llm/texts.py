"""Made-up documents that hold what trips up text jobs."""

import random

WORDS = ["the", "of", "Rail", "café", "straße", "Ωmega", "ticket,", "hotel.", "42", "|", "漢字", "a"]


def documents(seed=1, n=40):
    """Random texts, copies, near copies and shared passages; nulls, blanks and one long text. ``(doc_id, text)``."""
    rnd = random.Random(seed)
    def text(k):
        return " ".join(rnd.choice(WORDS) + str(rnd.randint(0, 40)) for _ in range(k))
    shared = text(20)
    rows = [text(rnd.randint(0, 60)) for _ in range(n)]
    rows += [rows[3], rows[3], rows[5] + " end", f"{text(9)} {shared}\n{text(4)}", f"{shared} {text(5)}", f"x\t{shared}"]
    rows += [None, "", " \n ", "one", text(3000)]
    rnd.shuffle(rows)
    return list(enumerate(rows, 100))
