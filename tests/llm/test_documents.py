"""Operators on documents, against brute force over small rows built here.

All texts, addresses and card numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cohort_analytics.llm import decontamination, near_duplicates, personal_data, quality_rules

DOC = "doc_id long, text string, source string, quality int"
SPACE = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    words = prose(1, 60)
    texts = [None, "", "   \n\t ", "one", " ".join(words), " ".join(words), "é😀 " * 30,
             "a b c d e f g h " * 9, "x" * 50_000, " ".join(prose(2, 9000)),
             "line\nline\n\n \nline end", "A | B | C | D\n" * 12]
    rows = [(i, t, None, 1) for i, t in enumerate(texts)]
    rows += [rows[4], (None, " ".join(words), "s", None), (None, None, None, None)]
    return spark.createDataFrame(rows, DOC)


def test_quality_counts_match_brute_force(odd_rows):
    for row in quality_rules.measure_quality(odd_rows).collect():
        text, q = row.text or "", row.quality
        words = re.findall(SPACE, text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_failing_lines_go_and_documents_that_lose_too_much(spark):
    good = " ".join(prose(3, 60))
    docs = spark.createDataFrame([
        (1, good + "\nHome | News | Sport | Mail | More\nAll rights reserved.", "s", 0),
        (2, "\n".join(" | ".join(prose(i, 9)) for i in range(9)), "s", 0)], DOC)
    kept = quality_rules.clean_documents(docs).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, good)]
    assert quality_rules.clean_documents(docs.limit(0)).collect() == []


def brute_groups(rows) -> dict[int, int]:
    sets = {}
    for i, text in rows:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(SPACE, words)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in sets}


def test_near_duplicate_groups_match_brute_force(spark):
    """A group larger than a small bucket, whose members mostly resemble only its source."""
    base = prose(4, 120)
    rows = [(0, " ".join(base)), (1, None), (2, ""), (3, "Two words"), (4, "two WORDS")]
    for i in range(5, 75):
        rng, text = random.Random(i), list(base)
        for at in rng.sample(range(120), 3 if i % 7 else 8):
            text[at] = f"new{i}x{at}"
        rows.append((i, " ".join(text)))
    rows += [(i, " ".join(prose(i, 80))) for i in range(75, 90)] + [(90, " ".join(base))]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOC)
    found = {r.doc_id: r.component_id for r in near_duplicates.find_groups(docs).collect()}
    assert found == brute_groups(rows)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(found.values())


def test_near_duplicates_of_odd_rows(spark, odd_rows):
    groups = near_duplicates.find_groups(odd_rows).collect()
    assert len(groups) == odd_rows.count()
    by_id = {r.doc_id: r.component_id for r in groups if r.doc_id is not None}
    assert by_id[5] == by_id[4] == 4 and by_id[0] == 0 and by_id[1] == 1
    assert near_duplicates.find_groups(odd_rows.limit(0)).collect() == []


def test_benchmark_passages_are_found(spark, odd_rows):
    item, other = prose(5, 40), prose(6, 12)
    edited = item[:20] + ["changed"] + item[21:]
    docs = spark.createDataFrame([
        (1, " ".join(prose(7, 50) + [w.upper() for w in item] + prose(8, 9)), "s", 0),
        (2, " ".join(edited), "s", 0), (3, " ".join(prose(9, 99)), "s", 0),
        (4, " ".join(item[:20]), "s", 0), (5, " ".join(item + other), "s", 0), (6, None, "s", 0)],
        DOC)
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "a b"),
                                   (5, " ".join(item))], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {
        (1, 1, 50), (2, 1, 0), (5, 1, 0), (5, 2, 40)}  # the edited item shares 31 of 41 shingles
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} >= {3, 4, 6}
    assert decontamination.find_passages(odd_rows, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_extra_columns_come_back_unchanged(spark):
    """Columns named like those the operators work with, beside texts that each one changes."""
    text = " ".join(prose(11, 60))
    names = ["row", "row_key", "row_check", "spans", "quality", "node", "found", "text_copy"]
    rows = [(1, text + " mail me at zed@mail.example\nHome | News | Sport | Mail | More", 5, *names),
            (2, " ".join(prose(12, 60)), 6, *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(1, " ".join(prose(13, 20)))], "item_id long, text string")
    for change in (quality_rules.clean_documents, near_duplicates.drop_near_duplicates,
                   lambda d: decontamination.drop_contaminated(d, items), personal_data.sanitise):
        out = change(docs)
        assert out.columns == docs.columns
        kept = out.collect()
        assert len(kept) == 2 and all(list(r)[3:] == names for r in kept)
        assert all(r.n_chars in (5, 6, len(r.text)) for r in kept)


def test_personal_data_places(spark):
    texts = ["é mail a.b@c-d.example.org. 10.0.0.255 or 256.1.1.1, 1.2.3.4.5", None, "",
             "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "+49 (30) 1234-5678 +1 2", "7" * 9000,
             "a@b.c_d@e.f", "@" * 500 + "x" * 5000]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOC)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in personal_data.find_personal_data(docs).collect()}
    # words that no other text has give the value beside them away
    assert found == {0: [("remove", 2, 6), ("email", 7, 26), ("ip", 28, 38), ("ip", 53, 60)],
                     1: [], 2: [], 3: [("remove", 0, 4), ("card", 5, 24), ("remove", 25, 28)],
                     4: [("phone", 0, 18)], 5: [],
                     6: [("email", 0, 5), ("email", 5, 11)], 7: []}


def test_terms_that_give_a_person_away_are_removed(spark):
    """A nickname only ever seen beside one address goes; common words stay."""
    rows = [(i, f"please ask Zorbinax at zed@mail.example about the house number {i}", None, 1)
            for i in range(8)]
    rows += [(i, f"please ask about the house at number {i}", None, 1) for i in range(8, 60)]
    clean = personal_data.sanitise(spark.createDataFrame(rows, DOC))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[3] == "please ask  at [EMAIL] about the house number 3"
    assert texts[20] == rows[20][1]


def test_a_value_of_one_document_is_given_away_by_rare_words_only(spark):
    """Zorbinax stands beside the only mention of an address; Ember is cut out of November."""
    far = "house " * 9
    rows = [(0, f"November {far}Zorbinax at zed@mail.example about the house", None, 1),
            (1, "ember", None, 1)]
    rows += [(i, "about the house at november", None, 1) for i in range(2, 60)]
    assert len(f"{far}Zorbinax at ") < personal_data.CONTEXT + 8
    clean = personal_data.sanitise(spark.createDataFrame(rows, DOC))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == f"November {far} at [EMAIL] about the house"
    assert texts[1] == "ember" and texts[2] == rows[2][1]


def test_digest_of_no_spans_is_that_of_an_empty_text(spark, data_root):
    rows = personal_data.document_personal_data(spark, f"{data_root}/sf0.001").collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert all((r.base_sha256 == empty) == (r.n_email + r.n_ip + r.n_card + r.n_phone == 0)
               for r in rows)


def test_shouted_repeated_and_boilerplate_lines_go(spark):
    """Made-up lines: each failing one stands between prose; headings, brackets and blanks stay."""
    lines = [" ".join(prose(n, 15)) for n in range(6)]
    bad = ["BUY THE BEST WATCHES HERE TODAY AND SAVE A LOT", "Alle Rechte vorbehalten.", "© Tous droits réservés",
           "Todos los derechos reservados 2020", lines[0]]
    fine = ["CHAPTER ONE", "", "}", "", "}"]
    text = "\n".join([*lines[:3], *bad, *fine, *lines[3:]])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality_rules.clean_documents(docs).first().text == "\n".join([*lines[:3], *fine, *lines[3:]])
