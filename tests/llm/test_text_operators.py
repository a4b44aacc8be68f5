"""The text operators against plain versions of themselves, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from sabana.llm import byte_bpe, decontamination, imatch, main_text, near_duplicates, pii, quality, repeated_passages, token_counts, token_files
from sabana.llm.suffix_automaton import SuffixAutomaton
from sabana.llm.words import text_word_hashes

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("aeioustrnl") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


SHARED = prose(60)
LONG = prose(3000)
BASE = prose(150)
TEXTS = [
    None, "", " \n ", "one", SHARED, f"{prose(40)} {SHARED} {prose(30)}", f"{SHARED}\n{prose(25)}", LONG, LONG,
    BASE, BASE.replace(BASE.split()[70], "changed", 1), "the " * 200, "Ünïcode 漢字 🙂   text", "mail ann.lee@example.com or +1 (212) 555-0100",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i}", 0, "old") for i, t in enumerate(TEXTS)] + [(4, SHARED, "en", "s4", 0, "old"), (None, "no id", "en", "s", 0, "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_tokens string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_round_trip(docs, nothing):
    file = path(byte_bpe.RANK_FILE)
    whole = byte_bpe.encoding(file)
    texts = {i: t or "" for i, t in enumerate(TEXTS)} | {None: "no id"}
    for row in byte_bpe.encode_documents(docs, file).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == whole.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id] and row.n_tokens == len(row.token_ids) // 4
    assert byte_bpe.encode_documents(nothing, file).count() == 0
    parts = list(byte_bpe.pieces(LONG, 500))
    assert len(parts) > 5 and sum((whole.encode_ordinary(p) for p in parts), []) == whole.encode_ordinary(LONG)


@pytest.mark.parametrize("ids", [[], [7], [5] * 300, list(range(1000)), [2**32 - 1, 0] * 200, [3] * 255 + [2**31]])
def test_packed_ids_round_trip(ids):
    data = token_files.pack(np.array(ids, np.uint32))
    assert token_files.unpack(data).tolist() == ids
    assert token_files.unpack(data, 100, 270).tolist() == ids[100:270]


def test_token_files_hold_the_library_ids(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path(token_files.VOCABULARY))
    rows = token_files.read_documents(spark, token_files.write(docs, str(tmp_path / "a"), path(token_files.VOCABULARY))).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 4, 4, *range(5, len(TEXTS))]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert row.start == start
        start += row.n_tokens
    assert token_files.read_documents(spark, token_files.write(nothing, str(tmp_path / "b"), path(token_files.VOCABULARY))).count() == 0


def test_repeated_windows_match_brute_force(docs, nothing, monkeypatch):
    def expected():
        seen, out = set(), {}
        for i, text in [(None, "no id"), *enumerate(TEXTS)]:
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            gone = set()
            for k in range(len(words) - 19):
                window = tuple(words[k : k + 20])
                if window in seen:
                    gone.update(range(k, k + 20))
                seen.add(window)
            out[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
        return out

    for limit in (2000, 1):  # with automata, and with every window compared singly
        monkeypatch.setattr(repeated_passages, "PASSAGES", limit)
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.without_repeats(docs).collect()}
        assert got == expected()
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_suffix_automaton_matching_statistics():
    rng = random.Random(1)
    known = [[rng.randint(0, 2) for _ in range(30)] for _ in range(5)]
    automaton = SuffixAutomaton()
    for sequence in known:
        automaton.add(sequence)
    runs = {tuple(s[i:j]) for s in known for i in range(30) for j in range(i, 31)}
    new = [rng.randint(0, 2) for _ in range(60)]
    assert automaton.matches(new) == [max(n for n in range(e + 2) if tuple(new[e + 1 - n : e + 1]) in runs) for e in range(60)]


def test_near_duplicates(docs, nothing):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes[8] == 7 and classes[10] == 9 and classes[1] == 0
    assert classes[5] == 5 and classes[6] == 6 and classes[3] == 3
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 2, 3, 4, 5, 6, 7, 9, 11, 12, 13]
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_alignment_of_long_texts_is_quick_and_exact():
    words = text_word_hashes(" ".join(f"w{k}" for k in range(100_000)))
    assert near_duplicates.ordered_share(words, np.r_[words[50_000:], words[:50_000]]) == 0
    fewer = np.delete(words, np.arange(0, 100_000, 50))
    # Each of the 2,000 deletions costs five runs of one text and four of the other, but for the first.
    assert near_duplicates.ordered_share(words, fewer) == pytest.approx(0.82, abs=0.02)
    a = words[:900]
    for edits in (10, 60):
        b = np.delete(a, np.arange(0, 900, 900 // edits))
        runs = near_duplicates.shingles(a), near_duplicates.shingles(b)
        assert near_duplicates.alignment(a.tolist(), b.tolist(), 2000) == near_duplicates.sparse_alignment(*runs, 900)


@pytest.mark.parametrize("size", [8, 9, 10])
def test_short_texts_share_a_sketch_with_one_word_added(size):
    for k in range(200):
        words = [f"t{k}x{n}" for n in range(size + 1)]
        for shorter in (words[1:], words[:-1]):
            a, b = " ".join(shorter), " ".join(words)
            assert near_duplicates.near_duplicate(text_word_hashes(a), text_word_hashes(b))
            assert set(near_duplicates.sketches(a)) & set(near_duplicates.sketches(b))


def test_near_duplicates_among_texts_with_much_in_common(spark):
    common, rows = prose(870), []
    for pair in range(0, 120, 2):
        # Alike by 0.83 within a pair and by 0.76 across pairs.
        own = " ".join(f"p{pair}x{k}" for k in range(43))
        rows += [(i, f"{common} {own} {' '.join(f'd{i}x{k}' for k in range(87))}") for i in (pair, pair + 1)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: i - i % 2 for i in range(120)}


def test_leaks_are_found_when_edited(spark, docs, nothing):
    item = prose(30).split()
    edited = item[:8] + ["other"] + item[9:20] + ["more", "words"] + item[20:]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, prose(30)), (3, ""), (4, None), (None, "x")], "item_id long, text string")
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame([(100, f"{prose(200)} {' '.join(edited).upper()} {prose(50)}")], "doc_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(corpus, tests).collect()] == [(100, 1)]
    assert decontamination.without_leaks(corpus, tests).count() == corpus.count() - 1
    assert decontamination.find_leaks(nothing, tests).count() == 0
    assert decontamination.find_leaks(corpus, tests.where("false")).count() == 0


def test_leaks_are_found_however_the_edits_are_spread(spark):
    items = {size: [f"w{size}x{k}" for k in range(size)] for size in (4, 12, 30, 59)}
    edits = {
        "exact": lambda k, w: w,
        "fourth": lambda k, w: "changed" if k % 4 == 3 else w,
        "fifth": lambda k, w: "changed" if k % 5 == 4 else w,
        "added": lambda k, w: f"{w} added" if k % 2 else w,
    }
    # The copies with changed words are made up for the test.
    rows = [(size * 10 + n, f"{prose(80)} {' '.join(edit(k, w) for k, w in enumerate(words))} {prose(80)}") for size, words in items.items() for n, edit in enumerate(edits.values())]
    tests = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), tests)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(size * 10 + n, size) for size in items for n in range(len(edits))]


def test_surrogates(docs):
    text = "Card 4111 1111 1111 1111, ann.lee@example.com, 10.0.0.1, +1 (212) 555-0100, Mr John Smith; again ann.lee@example.com. Version 3.1.2 of 2020."
    new, n = pii.replace_entities(text, "k")
    assert n == 6 and not any(s in new for s in ("4111 1111 1111 1111", "ann.lee", "10.0.0.1", "555-0100", "John", "Smith"))
    assert "Version 3.1.2 of 2020." in new
    assert len(set(re.findall(r"\S+@\S+\.com", new))) == 1
    card = re.sub(r"\D", "", re.search(r"Card ([\d ]+)", new)[1])
    assert pii.luhn_digit(card[:-1]) == card[-1]
    assert sorted(pii.successor(i, 50, "k") for i in range(50)) == list(range(50)) and all(pii.successor(i, 50, "k") != i for i in range(50))
    out = pii.anonymise(docs)
    assert out.columns == docs.columns and out.where("text IS NULL").count() == 1
    assert pii.collisions(pii.entity_table(docs, "k")).count() == 0


def test_token_counts_match_the_library():
    from tokenizers import Tokenizer, models

    pieces = token_counts.vocabulary(path(token_counts.MODEL))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    for text in [t for t in TEXTS if t] + ["a  b\n\nc ", "aaaa" * 50]:
        marked = "▁" + text.replace(" ", "▁")
        found = library.encode(marked)
        assert token_counts.PieceCounter(pieces).count(text) == sum(1 if i else len(marked[a:b].encode()) for i, (a, b) in zip(found.ids, found.offsets))
    assert token_counts.PieceCounter({"a": -1.0}).count("") == 0


def test_main_text():
    long = "This paragraph says a few things about a subject, at some length. It ends here."
    page = f"<html><body><nav><ul><li><a href=a>Home</a></ul></nav><article><h1>Title</h1><p>{long}<p>A &amp; b<br>c</article><footer>End</footer>"
    model = main_text.train([main_text.blocks(page)] * 20)
    assert model.extract([page, None, "", "<script>var a = '<p>x</p>'</script>"]) == [f"Title\n{long}\nA & b c", "", "", ""]


def test_quality_on_held_out_texts():
    good, bad = [prose(60) for _ in range(80)], [" ".join(w.upper() + "!!" for w in prose(60).split()) for _ in range(40)]
    model = quality.train([quality.bag(t) for t in good[:60] + bad[:30]], np.array([1] * 60 + [0] * 30))
    assert min(map(model.score, good[60:])) > 0.7 > max(map(model.score, bad[30:]))
    assert 0 <= model.score("") <= 1
    assert quality.train([], np.zeros(0, int)).score("x") == 0.5


def test_fingerprints(docs, nothing):
    rows = {r.doc_id: r for r in imatch.edit_study(docs).collect()}
    assert rows[7].fingerprint == rows[8].fingerprint and rows[0].fingerprint == rows[1].fingerprint
    text = TEXTS[9]
    third = len(text) // 3
    assert rows[9].edited_sha256 == hashlib.sha256((text[: len(text) - third] + TEXTS[8][:third]).encode()).hexdigest()
    assert imatch.edit_study(nothing).count() == 0


def test_likeness_tells_edited_copies_from_other_texts(spark):
    texts = [" ".join("".join(RNG.choices("abcdefghij", k=5)) for _ in range(200)) for _ in range(40)]
    rows = imatch.edit_study(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(r.near_edited > r.near_next for r in rows) >= 38


def test_names_are_protected_throughout_a_document(spark, nothing):
    """People made up for the test, with and without titles."""

    def new(text):
        return pii.replace_entities(text, "k")[0]

    out = new("Mr John Smith called. Later John Smith left, and Smith wrote.")
    assert "John" not in out and "Smith" not in out
    first, last = out.split(" ")[1:3]
    assert out == f"Mr {first} {last} called. Later {first} {last} left, and {last} wrote." and first in pii.GIVEN_NAMES[0]
    assert "Mary" not in new("My name is Mary Jones.") and "Jones" not in new("Then Mary Jones came.")
    assert new("Mrs Jennifer Lee").split(" ")[1] in pii.GIVEN_NAMES[1] and new("Frau Wilhelmina").endswith("na")
    assert new("Mark the date. Paul is a name, as is a mark.") == "Mark the date. Paul is a name, as is a mark."
    people = [f"{g} {s}" for g in ("Karen", "Paul", "Petra", "Xenia", "Ruprecht") for s in ("Okafor", "Lindqvist", "Moreau", "Tanaka")]
    for lead in ("Dr ", "My name is "):
        assert sum(p.split()[1] in new(f"the note says. {lead}{p} agreed") for p in people) == 0
    known = people[:12]
    assert sum(p.split()[1] in new(f"the note says that {p} agreed") for p in known) == 0
    assert len({new(f"Dr {p}") for p in people}) == len(people)
    # Every run has a secret of its own unless the session names one.
    assert pii.surrogate_key(spark) != pii.surrogate_key(spark)
    spark.conf.set(pii.KEY_SETTING, "ours")
    assert pii.surrogate_key(spark) == "ours"
    spark.conf.unset(pii.KEY_SETTING)
    assert pii.anonymise(nothing).count() == 0
    long = "call +1 (212) 555-0100 or " * 20000
    assert pii.replace_entities(long, "k")[1] == 20000
