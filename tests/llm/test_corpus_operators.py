"""Filter audit, repeated lines and tokenizer alignment against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from sabana.llm import filter_audit, repeated_lines, skewed_join, tokenizer_alignment

RNG = random.Random(9)
WORDS = ["".join(RNG.choice("aeioustrnlMK") for _ in range(RNG.randint(2, 7))) for _ in range(300)]
LINES = [" ".join(RNG.choice(WORDS) for _ in range(RNG.randint(1, 9))) for _ in range(60)]


def page(n):
    return "\n".join(RNG.choice(["", "  ", "short", "\t"]) + RNG.choice(LINES) + RNG.choice(["", " ", "\r"]) for _ in range(n))


TEXTS = [None, "", "\n\n", "Ünïcöde ¡línea! repeated\nÜNïcöde ¡línea! repeated", "ünïcöde ¡línea! repeated", "aé漢字🙂ß12 \n AÉ漢字🙂ß12", "$ $ $", "A B C d"]
TEXTS += [page(RNG.randint(1, 12)) for _ in range(60)] + ["one line for all of them " * 9] * 5 + ["the of and " * 3000, "\x00 <unk> <0x41> ▁ <|endoftext|>"]
ROWS = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "old", 1) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, line string, part int")


@pytest.fixture(scope="module")
def odd(docs):
    """With a repeated row and one that has neither id nor text nor source."""
    extra = docs.sparkSession.createDataFrame([(None, None, None, None, None), ROWS[9]], docs.schema)
    return docs.union(extra)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_filter_audit(spark, docs, odd):
    labels = spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(0, 60, 3)] + [(3, 1, 0)], "doc_id long, quality int, toxic int")
    known = {i: (i % 2 == 1, i % 7 == 0) for i in range(0, 60, 3)}
    fails, part = {}, {}
    for i, text, source, *_ in ROWS:
        t, w = text or "", words(text)
        part[i] = source or ""
        fails[i] = {
            f for f, bad in {
                "A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                "D": bool(re.search(r"[#$%&*|]", t)), "E": any((u or "") == t for u in TEXTS[:i]),
            }.items() if bad
        }
    expected = {}
    for p in set(part.values()):
        mine = [i for i in part if part[i] == p]
        for order in map("".join, permutations("ABCDE")):
            left = list(mine)
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                expected[p, order, step] = [
                    len(left), len(removed), sum(f in fails[i] for i in mine) - len(removed), sum(fails[i] == {f} for i in mine),
                    sum(known.get(i, (0, 0))[0] for i in removed), sum(known.get(i, (0, 0))[1] for i in removed),
                ]
    shapley = Counter()
    for (p, order, step), row in expected.items():
        shapley[p, order[step - 1]] += row[1]
    got = filter_audit.interactions(*filter_audit.failing_ids(docs, labels)).collect()
    assert len(got) == 3 * 600
    for row in got:
        assert list(row)[3:] == expected[tuple(row)[:3]] + [shapley[row.part, row.filter_order[row.step - 1]]]
    # A repeated row is one more document, which fails as its first copy does.
    rows, ids = filter_audit.failing_ids(odd, labels)
    assert rows.count() == len(ROWS) + 2 and {f: t.count() for f, t in ids.items()} == {
        f: sum(f in x for x in fails.values()) + (f in fails[9]) + (f == "A") for f in "ABCDE"
    }
    assert filter_audit.interactions(*filter_audit.failing_ids(docs.where("false"), labels)).count() == 0


def plain_lines(texts):
    """Line by line, with a dictionary of all keys."""
    space = " \t\n\x0b\x0c\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(space))
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or i == min(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_repeated_lines(docs, odd, monkeypatch):
    expected = plain_lines([(i, t) for i, t, *_ in ROWS])
    assert sum(n for *_, n in expected.values()) > 50
    got = {r.doc_id: tuple(r)[1:] for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == expected
    # A filter that is far too small only makes more lines suspects; frequent lines and rare ones are treated alike.
    monkeypatch.setattr(skewed_join, "FREQUENT_KEYS", 20)
    assert {r.doc_id: tuple(r)[1:] for r in repeated_lines.remove_repeated_lines(docs, filter_bits=9).collect()} == expected
    both = repeated_lines.remove_repeated_lines(odd).collect()
    assert len(both) == len(ROWS) + 2 and {r.doc_id: tuple(r)[1:] for r in both} == expected | {None: ("", 1, 0)}
    assert repeated_lines.remove_repeated_lines(docs.where("false")).count() == 0


def plain_alignment(texts, folder):
    """Token by token, with the tokenizers' own results and spans."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, tokenizer_alignment.PIECE_MODEL))
    shown = sorted(pre_tokenizers.ByteLevel.alphabet())
    visible = [b for b in range(256) if chr(b) in shown]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    rows, pairs = {}, {}
    for i, text in texts:
        whole = f" {text or ''}".encode()
        a = [(t, bytes(byte_of[c] for c in first.id_to_token(t))) for t in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        pieces = [(t, second.id_to_piece(t)) for t in second.encode(text or "")]
        b = [(t, bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode()) for t, p in pieces]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows[i], pairs[i] = [0, 0, 0, 0, ""], []
            continue
        links, groups, x, y, end_a, end_b, now = [], [], 0, 0, len(a[0][1]), len(b[0][1]), ([a[0][0]], [b[0][0]])
        while True:
            links.append((a[x][0], b[y][0]))
            old_a, old_b = end_a, end_b
            if old_a == old_b:
                groups.append(now)
                now = ([], [])
                if x + 1 == len(a):
                    break
            if old_a <= old_b:
                x, end_a = x + 1, end_a + len(a[x + 1][1])
                now[0].append(a[x][0])
            if old_b <= old_a:
                y, end_b = y + 1, end_b + len(b[y + 1][1])
                now[1].append(b[y][0])
        shown_groups = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows[i], pairs[i] = [len(a), len(b), len(groups), len(links), hashlib.sha256(shown_groups.encode()).hexdigest()], links
    count = Counter(p for found in pairs.values() for p in set(found))
    best = defaultdict(int)
    for (t, _), n in count.items():
        best[t] = max(best[t], n)
    return {i: r[:4] + [sum(count[p] == best[p[0]] for p in pairs[i]), sum(count[p] for p in pairs[i]), r[4]] for i, r in rows.items()}


@pytest.mark.parametrize("small", [False, True])
def test_tokenizer_alignment(docs, odd, monkeypatch, small):
    if small:
        for name, value in {"HELD_LINKS": 500, "FAN_IN": 2, "BLOCKS_AT_ONCE": 1}.items():
            monkeypatch.setattr(tokenizer_alignment, name, value)
        docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in (tokenizer_alignment.BYTE_RANKS, tokenizer_alignment.PIECE_MODEL)]
    expected = plain_alignment([(i, t) for i, t, *_ in ROWS], folder)
    assert {r.doc_id: list(r)[1:] for r in tokenizer_alignment.alignment(docs, *files).collect()} == expected
    assert tokenizer_alignment.alignment(odd, *files).count() == len(ROWS) + 2
    assert tokenizer_alignment.alignment(docs.where("false"), *files).count() == 0
