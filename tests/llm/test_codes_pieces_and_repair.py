"""Vector codes, piece encoding and conversation repair against plain versions, on small made-up rows."""

import heapq
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerflow.llm import pieces, repair, vectors
from tickerflow.llm.tokens import tokenizer_path


def test_transform_keeps_scaled_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-500, 500, (2, 5, 7))
    assert (((vectors.sequency(a) - vectors.sequency(b)) ** 2).sum(axis=1) == 8 * ((a - b) ** 2).sum(axis=1)).all()
    rows = vectors.sequency(np.eye(8, dtype=np.int64)).T
    assert [(np.diff(r) != 0).sum() for r in rows] == list(range(8))


def plain_codes(kept, parts, entries, rounds):
    width = len(kept[0]) // parts
    cut = [[[math.floor(256 * x) for x in v][p * width:(p + 1) * width] for v in kept] for p in range(parts)]
    books = [own[:entries] for own in cut]

    def assign(p):
        return [min((sum((a - b) ** 2 for a, b in zip(x, e)), j) for j, e in enumerate(books[p])) for x in cut[p]]

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for x, (_, j) in zip(cut[p], assign(p)):
                groups.setdefault(j, []).append(x)
            books[p] = [[sum(c) // len(groups[j]) for c in zip(*groups[j])] if j in groups else e
                        for j, e in enumerate(books[p])]
    found = [assign(p) for p in range(parts)]
    return books, [(bytes(f[i][1] for f in found), sum(f[i][0] for f in found)) for i in range(len(kept))]


@pytest.mark.parametrize("scale", [1.0, 1e6, 1e30])
def test_vector_codes_equal_plain_ones(spark, scale):
    rng = random.Random(4)
    data = [[rng.choice([-1, 0, 0.5, rng.gauss(0, 1)]) * scale for _ in range(12)] for _ in range(150)]
    data[20:30] = [data[3]] * 10
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0] * 6]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(data + odd)]
    table = vectors.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string"))
    books = vectors.train_codebooks(table, parts=4, entries=9)
    got = {r.vec_id: (bytes(r.code), r.error) for r in vectors.encode(table, books).collect()}
    want_books, want = plain_codes(data, 4, 9, 2)
    assert books.tolist() == want_books
    assert got == {i: (code, error if error < 2 ** 63 else None) for i, (code, error) in enumerate(want)}
    assert vectors.train_codebooks(vectors.usable(table.limit(0))) is None


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(tokenizer_path("piece_bpe_32k.model"), most_known=1000)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("aeinrst ho\n▁é<>01", max_size=200)))
def test_pieces_equal_the_library(encoder, text):
    assert encoder.encode(text) == encoder.model.encode(text)


def test_runs_and_joined_pieces_equal_the_library(encoder):
    rng = random.Random(2)
    known = sorted(encoder.scores)
    texts = ["".join(rng.choices(known, k=rng.randint(1, 9))) for _ in range(3000)]
    texts += [" " * 50 + "the", "ab" * 5000, "x" * 9999, "<s></s><unk><0x41>", "a\x00b", "漢🙂" * 99]
    assert all(encoder.encode(t) == encoder.model.encode(t) for t in texts)


def test_documents_are_encoded_and_decoded(spark, encoder):
    texts = [None, "", " ", "Two  words\n", "Two  words\n", "🙂　é"]
    docs = spark.createDataFrame([(i, t, [7]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    got = {r.doc_id: (r.ids, r.decoded) for r in pieces.encode_and_decode(
        docs, tokenizer_path("piece_bpe_32k.model")).collect()}
    assert got == {i: (encoder.model.encode(t or ""), t or "") for i, t in enumerate(texts)}
    assert pieces.encode_and_decode(docs.limit(0), tokenizer_path("piece_bpe_32k.model")).count() == 0


def plain_repair(turns):
    """Cheapest edits by trying them in the order of their cost and text."""
    seen, faults = set(), []
    for role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return [faults.count(f) for f in "bdt"], cost, audit, list(out)
        state = (i, roles[-1:], len(roles) == 0)
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role[0], (*out, (role, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles, out))
            if faults[i] not in ("b", "d"):
                more = 3 * (faults[i] == "t")
                role, text = turns[i]
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + (role[:1] or "-"), (*out, turns[i])))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, roles + new[0], (*out, (new, text))))


def test_repairs_equal_the_cheapest_plain_ones(spark):
    rng = random.Random(6)
    # Made-up turns, many of them broken on purpose.
    said = ["Yes.", "No!", "cut off", "", " \t", "Why? ", "Go."]
    convs = {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rng.choice([f"{k}.", rng.choice(said)])) for k in range(rng.choice([1, 2, 3, 6, 12, 70]))] for c in range(120)}
    rows = [(c, k, r or None, t or None, "x") for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in repair.repair_conversations(table).collect()}
    ordered = repair.ordered_turns(table)
    left = {}
    for r in repair.repaired_turns(ordered, repair.cheapest_edits(repair.find_faults(ordered))).orderBy("conv_id", "place").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, turns in convs.items():
        faults, cost, audit, repaired = plain_repair(turns)
        r = got[c]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit, left.get(c, [])) == (faults, cost, audit, repaired), turns
        initials = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_equal_rows_missing_numbers_and_empty_tables(spark):
    # Made up: a repeated row, turns without a number and a gap.
    rows = [(1, None, "user", "A."), (1, 2, "assistant", "B."), (1, 2, "assistant", "B."), (1, 5, "user", "A."), (2, None, "user", " ")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in repair.repair_conversations(table).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit, got[1].cost) == (2, 2, "KKDD", 8)
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert repair.repair_conversations(table.where(F.lit(False))).count() == 0


def test_long_conversations_join_from_spans():
    kinds = "".join(random.Random(8).choices(["u ", "a ", "s ", "ut", "ab", "ud", "- "], k=500))
    one_by_one = repair.turn_cells(kinds[:2])
    for i in range(2, len(kinds), 2):
        one_by_one = repair.combine(one_by_one, repair.turn_cells(kinds[i:i + 2]))
    assert repair.span_cells(kinds) == one_by_one
