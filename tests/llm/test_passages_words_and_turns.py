"""Repeated passages, spelling variants and conversation repair against brute force.

All texts, words and chat turns are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from spark_telemetry.llm import conversation_repair, repeated_passages, spelling_variants

DOCS = "doc_id long, text string, kept string"
TURNS = "conv_id long, turn long, role string, text string, cost string"


def _without_repeats(rows, window):
    first, split = {}, [(-2**63 if i is None else i, (text or "").split()) for i, text, _ in rows]
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, i), i)
    found = []
    for i, words in split:
        gone = {k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < i for k in range(at, at + window)}
        found.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(found)


@pytest.mark.parametrize("window", [2, 7, 50])
def test_repeated_passages_equal_every_window(spark, window):
    rng = random.Random(window)

    def words(count):
        return [rng.choice(["ka", "to", "mi", "rué", "se"]) + str(rng.randint(0, 60)) for _ in range(count)]

    shared = [words(n) for n in (window - 1, window, window + 1, 3 * window, 120)]
    rows = [(i, " ".join(words(rng.randint(0, 90)) + rng.choice(shared) + words(rng.randint(0, 9)) + rng.choice(shared)), "x") for i in range(60)]
    rows += [(100 + i, rows[7][1], None) for i in range(9)] + [(5, rows[9][1], ""), (200, "la la\t" * 200, ""), (201, " la \n la" * 90, "")]
    rows += [(300, None, None), (301, "", ""), (None, " ".join(shared[3]), ""), rows[3], rows[3]]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(4), window).collect()
    assert sorted((-2**63 if r.doc.doc_id is None else r.doc.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == _without_repeats(rows, window)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"w{i}é" for i in range(500)).encode()
    whole = repeated_passages.word_hashes(text)
    monkeypatch.setattr(repeated_passages, "BYTES_AT_ONCE", 40)
    assert len(whole) == 500 and (repeated_passages.word_hashes(text) == whole).all()


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcdeéf", k=rng.randint(4, 8))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.randint(1, 40)
        for _ in range(4):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "a", "É", stem[at] * 2]) + stem[at + 1:]] * rng.randint(1, 9)
    rng.shuffle(words)
    rows = [(i, ", ".join(words[i::20]).replace("a", "A", 2), "") for i in range(20)] + [(30, None, ""), (31, "", ""), (32, "12 _", "")]
    lower = str.maketrans("ABCDEF", "abcdef")
    counts = Counter(w for _, text, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if _one_edit(w, v)] for w in known}
    forms = {w: min(found, key=lambda v: (-known[v], v)) for w, found in near.items() if found}
    forms = {w: form for w, form in forms.items() if known[form] >= 2 * known[w]}
    wanted = {}
    for word in known:
        root = word
        while root in forms:
            root = forms[root]
        wanted[word] = (forms.get(word), root, known[word], len(near[word]), known.get(forms.get(word)))
    found = spelling_variants.group_variants(spark.createDataFrame(rows, DOCS)).collect()
    assert len(forms) > 20 and len(found) == len(wanted) and {r.word: tuple(r)[1:] for r in found} == wanted


def _repair(rows):
    """Faults and cheapest repair by trying every edit at every place, shortest audits kept per last turn."""
    following, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", [])}

    def offer(items, turn, item):
        if turn not in items or item[:2] < items[turn][:2]:
            items[turn] = item

    for at in range(len(rows) + 1):
        for _ in range(4):
            for turn, (cost, audit, lines) in list(best.items()):
                offer(best, following[turn], (cost + 5, audit + "I", lines + [names[following[turn]] + ":"]))
        if at == len(rows):
            break
        (_, role, text), after = rows[at], {}
        for turn, (cost, audit, lines) in best.items():
            offer(after, turn, (cost + 2, audit + "D", lines))
            if faults[at] not in ("blank", "duplicate"):
                cost += 5 if faults[at] else 0
                for new in {following[turn], "s" if not turn else following[turn]}:
                    if role[:1] == new:
                        offer(after, new, (cost, audit + "K", lines + [f"{role}:{text}"]))
                    if new != "s":
                        offer(after, new, (cost + 1, audit + "R", lines + [f"{names[new]}:{text}"]))
        best = after
    cost, audit, lines = min((best[turn] for turn in ("", "a") if turn in best), key=lambda item: item[:2])
    turns = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(one[1][:1] + two[1][:1] not in ("su", "ua", "au") for one, two in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def _by_turn(row):
    return row[0] is not None, row[0] or 0, row[1], row[2]


@pytest.mark.parametrize("block", [1, 3, 64])
def test_repairs_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block)
    rng = random.Random(block)
    for _ in range(400):
        rows = sorted(((rng.randint(0, 9), rng.choice(["system", "user", "user", "assistant", "tool"]), rng.choice(["a.", "b!", "", "c", "d?", "e."]))
                       for _ in range(rng.randint(0, 12))), key=_by_turn)
        conversation, seen = conversation_repair.Conversation(), set()
        for turn, role, text in rows:
            conversation.add(turn, role, text, (role, text) in seen)
            seen.add((role, text))
        assert conversation.result() == _repair(rows)


def test_conversations_are_repaired_whole(spark):
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "user", "assistant", None, ""]
    rows = [(rng.randint(0, 40), rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(["One.", "Two", "", None, "É?", "a\nb."]), "x") for _ in range(300)]
    rows += [(99, i // 2, roles[1 + i % 2], f"Turn {i}.", "x") for i in range(700)] + rows[:5]
    groups = defaultdict(list)
    for id_, turn, role, text, _ in rows:
        groups[id_].append((turn, " " if role is None else role, " " if text is None else text))
    wanted = sorted((id_, *_repair(sorted(own, key=_by_turn))) for id_, own in groups.items())
    turns = spark.createDataFrame(rows, TURNS)
    assert sorted(map(tuple, conversation_repair.repair_conversations(turns.repartition(5)).collect())) == wanted


def test_empty_tables(spark):
    docs, turns = spark.createDataFrame([], DOCS), spark.createDataFrame([], TURNS)
    for found in (repeated_passages.remove_repeats(docs), spelling_variants.group_variants(docs), conversation_repair.repair_conversations(turns)):
        assert found.count() == 0
