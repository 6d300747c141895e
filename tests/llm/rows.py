"""Small made-up documents, odd ones included, and plain versions of the text rules."""

from __future__ import annotations

import re

LATE = 1 << 62  # where a NULL doc_id sorts
PASSAGE = " ".join(f"word{i}" for i in range(13))
LINE = "This long line stands in many documents, word for word."

ROWS = [
    (1, f"first {PASSAGE} end\n{LINE}\nshort line"),
    (2, f"{PASSAGE}\n  {LINE.upper()}\t\nown words of the second document here"),
    (3, f"{LINE}\n{LINE}\n\nthird"), (4, f"{LINE}\n"), (5, LINE), (6, f"x\n{LINE}"),
    (6, f"another text with the same id\n{LINE}"), (7, f"x {PASSAGE} y"), (7, f"x {PASSAGE} y"),
    (8, None), (9, ""), (10, " \n\t "), (11, "Ünïcödé ½ 日本 don't  \x1c we'll <|endoftext|> 123"),
    (12, "spam " * 400), (13, "a" * 3000), (14, " ".join(f"t{i}" for i in range(3000))),
    (15, " ".join(f"t{i}" for i in range(2990))), (16, "one two"), (17, "ONE  two"), (None, f"{LINE}\n{PASSAGE}"),
]


def documents(spark, rows=ROWS):
    """The rows with a further column whose name an operator might want for itself."""
    return spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n long")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def order(doc_id):
    return LATE if doc_id is None else doc_id
