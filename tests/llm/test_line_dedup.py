"""Repeated lines against a plain count of all documents."""

import random
from collections import defaultdict

from tickframe.llm.line_dedup import drop_repeated_lines

SPACE = "\t\n\x0b\x0c\r "


def cleaned(rows, min_chars=20, min_docs=3):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for x in lines:
            ids = holders[key(x)]
            last = max((i for i in ids if i is not None), default=None)
            if len(key(x)) < min_chars or len(ids) < min_docs or doc_id == last:
                kept.append(x)
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def made_up_rows():
    rng = random.Random(1)
    pool = [f"{'É' * rng.randrange(3)}Line number {i} {'of words ' * rng.randrange(4)}" for i in range(60)] + ["", "short", " " * 30]
    rows = []
    for i in range(80):
        lines = [rng.choice(pool) for _ in range(rng.randrange(1, 12))] + [f"unique to {i} and long enough"]
        rng.shuffle(lines)
        rows.append((i, "\n".join(rng.choice([str, str.upper, lambda x: f"\t{x} \r"])(x) for x in lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "Every document has this line\n" * 3000), (104, "every document has this line"), (105, "EVERY document has this line ")]
    return rows + rows[:5] + [(None, rows[3][1]), (None, "every document has this line\nx")]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "kept", 5) for r in rows], "doc_id long, text string, id string, line int")
    got = [(r.document.doc_id, r.document.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted(cleaned(rows), key=repr)


def test_other_columns_stay_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, "a", "x", 2)], "doc_id long, text string, drops string, `row.key` int")
    result = drop_repeated_lines(docs)
    assert result.select("document.*").collect() == docs.collect()
    assert drop_repeated_lines(docs.limit(0)).collect() == []
