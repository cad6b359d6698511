"""The text operators against plain Python versions, on small rows that hold nulls, blanks and repeats."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerflow.llm import chat, decontaminate, language, likelihood, near, packing, quality, repeats, secrets
from tickerflow.llm import token_files
from tickerflow.llm.hashing import KEPT_POWERS, word_hashes
from tickerflow.llm.tokens import TextEncoder, tokenizer_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, quality string, owner string"


def made_texts() -> list[str | None]:
    """Random prose with near copies, repeated lines, blanks and odd characters."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 120, 400]))) for _ in range(30)]
    near_copies = [t.replace(vocabulary[0], "CHANGED") + " end" for t in base[:12]]
    return [None, "", " \n\t", "one", "ab " * 90, "x\n" * 70, "a  b c\x1cd", "日本 語 🙂 é", *base, *near_copies,
            base[0], base[1].upper(), "\n".join([base[2], base[2], base[3]])]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, f"s{i % 3}", "x", None) for i, t in texts.items()], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_counts(docs, texts):
    got = rows(quality.measured(docs).select("doc_id", "quality.counts.*"))
    for i, text in texts.items():
        text = text or ""
        words = WORDS.findall(text)
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + s for k, w in enumerate(windows) if often[w] > 1 for s in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), i


def test_similarity_components(docs, texts):
    got = rows(near.link_documents(docs, 4, 85))
    sets = {}
    for i, text in texts.items():
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("most_pieces", [10_000, 1, 0])
def test_repeated_bytes_are_removed(docs, texts, most_pieces):
    got = rows(repeats.remove_repeats(docs, most_pieces))
    seen = set()
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(raw[p:p + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (
            bytes(b for b, g in zip(raw, gone) if not g), sum(gone), spans), i


def test_small_buckets_are_compared_in_little_memory():
    rng = np.random.default_rng(1)
    own = [rng.bytes(150) for _ in range(10_000)]
    own[1::4] = own[::4]
    table = pa.table({"bucket": np.arange(10_000) // 2, "doc_id": np.arange(10_000), "first": np.zeros(10_000, np.int32),
                      "piece": pa.array(own, pa.binary())})
    tracemalloc.start()
    found = pa.Table.from_batches(repeats.refined_buckets(table, np.arange(0, 10_001, 2)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [{"doc_id": i, "first": 0, "last": 50} for i in range(1, 10_000, 4)]
    assert peak < 40e6


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(texts, name):
    encoder, fresh = TextEncoder(tokenizer_path(name), most_words=200), Tokenizer.from_file(tokenizer_path(name))
    # Made-up texts that hold the names of special tokens.
    given = [*texts.values(), "a<|endoftext|>b", "so <|endoftext|> it <|startoftext|>", "<|endoftext", "<|startoftext|>"]
    for _ in range(2):
        for text, ids in zip(given, encoder.encode(given)):
            assert np.frombuffer(ids, "<u4").tolist() == fresh.encode(text or "", add_special_tokens=False).ids, text
    plain = TextEncoder(tokenizer_path(name), plain=True).encode(["<|endoftext|>"])[0]
    assert len(plain) > 4


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_takes_letters_and_marks_apart(name):
    encoder, fresh = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(5)
    letters = " .,;:!?'*#abcXYZéñß中1ǅİſK\n-\u0301\u0307\u0345\u02b0tsmdжЯйΣςσѓ"
    given = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5000)]
    for text, ids in zip(given, encoder.encode(given)):
        assert np.frombuffer(ids, "<u4").tolist() == fresh.encode(text, add_special_tokens=False).ids, text
    encoder.encode(["a house, a garden."])
    want = fresh.encode("a garden, a house.", add_special_tokens=False).ids
    encoder.tokenizer = encoder.model = None  # everything in the next text is known by now
    assert np.frombuffer(encoder.encode(["a garden, a house."])[0], "<u4").tolist() == want


def test_repeated_documents_stay_apart_in_token_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    stored = token_files.write_tokens(docs, f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json"))
    got = token_files.with_starts(token_files.token_digests(stored), stored).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(1, 0, 3), (1, 3, 3), (2, 6, 1)]


def test_token_table_round_trip(docs, texts, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    stored = token_files.write_tokens(docs, f"{scratch}/tokens", path)
    got, starts = rows(stored), rows(token_files.with_starts(stored, stored))
    encoder, start = TextEncoder(path), 0
    for i, text in texts.items():
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i].ids, starts[i].start) == (ids, start)
        start += len(ids)


def test_packing_is_gapless_and_near_its_bound(spark):
    rng = random.Random(1)
    pieces = spark.createDataFrame(
        [(i, 0, 0, rng.choice([1, 5, 40, 64, rng.randint(1, 64)]), 0) for i in range(600)], packing.PIECES)
    got = packing.pack(pieces, 64, most_pieces=100).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in got.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    bound = packing.fewest_bins(got["length"].to_numpy(), 64)
    assert len(got) == 600 and bound <= got["sequence_id"].nunique() <= bound * 1.05 + 2


def test_secrets_and_ownership(spark):
    # All credentials here are made up for the test.
    live, copied = "Zk3" + "aB7q" * 9, "Qw9" + "xY2z" * 9
    texts = [None, "", f"é password = 'hunter22' {live}", "token=abc", "AKIA" + "A1" * 9, "f" * 30, *[f"see {copied} ok"] * 6]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = rows(secrets.find_secrets(docs))
    assert [[(s.kind, s.start, s.end) for s in got[i].base] for i in range(6)] == [
        [], [], [(0, 2, 22)], [], [(1, 0, 22)], [(2, 0, 30)]]
    assert [len(got[i].live) for i in range(12)] == [0, 0, 1] + [0] * 9 and got[7].n_copied == 1
    masked = rows(secrets.mask_secrets(docs))
    assert (masked[0].text, masked[2].text, masked[3].text) == (None, "é <secret>' <secret>", "token=abc")


def test_changed_questions_are_found(spark):
    item = "Anna bought 12 apples for 3 dollars each at the market. How much did Anna pay to the seller in the end?"
    texts = [None, "", "So. " + item.replace("Anna", "Maria").replace("12", "40"), "the seller in the end was at the market"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.consistency) for r in found] == [(2, 7, 1.0)]


def test_conversations_can_be_read_back(spark):
    # Made-up turns whose texts look like the marks of chat templates.
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|role|>", "<~|~~|", None, "", "<<SYS>>[~INST]<", "|text|>"]
    turns = [(1, k, "user" if k % 3 else "assistant", t, "x") for k, t in enumerate(said)] + [(2, None, None, None, "x")]
    got = rows(chat.format_conversations(spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string, turns string")).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("read")), "conv_id")
    assert [(t.role, t.text) for t in got[1].read] == [(r, t or "") for _, _, r, t, _ in turns[:-1]]
    assert [(t.role, t.text) for t in got[2].read] == [("", "")]


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    kinds = {"aa": "the and ing of tion".split(), "bb": "der und sch ung ein".split()}
    data = [(i, " ".join("".join(rng.choices(kinds[x], k=2)) for _ in range(40)), x)
            for i, x in enumerate(["aa", "bb"] * 40)] + [(90, None, "aa"), (91, "12 !", None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    got = rows(language.identify(docs, language.train(docs.where("doc_id < 40"))))
    assert all(got[i].lang_pred == x for i, _, x in data[40:80])
    assert (got[90].lang_pred, got[91].lang_pred, got[91].score) == ("und", "und", 0)
    assert language.train(docs.limit(0)) is None


def test_order_makes_words_likelier(spark):
    rng = random.Random(2)
    text = "one two three four five six seven eight " * 40
    mixed = text.split()
    rng.shuffle(mixed)
    docs = spark.createDataFrame([(i, text) for i in range(30)], "doc_id long, text string")
    counts = likelihood.word_counts(docs)
    frequent = likelihood.frequent_words(counts)
    model = likelihood.train(docs, frequent)
    got = rows(likelihood.score(spark.createDataFrame(
        [(1, text), (2, " ".join(mixed)), (3, None)], "doc_id long, text string"), counts, frequent, model))
    assert got[1].log_likelihood > got[2].log_likelihood
    assert (got[3].n_tokens, got[3].log_likelihood, got[3].mean_log_likelihood) == (0, 0, None)


def test_rare_words_are_told_apart(spark):
    vocabulary = [f"w{i}" for i in range(400)]
    classes = likelihood.word_hashes([" ".join(vocabulary[300:]).encode()])[0] % np.uint64(likelihood.SHARED)
    a, b = next((300 + i, 300 + j) for i in range(100) for j in range(i) if classes[i] == classes[j])
    texts = [" ".join(vocabulary[:300] * 9)] + [vocabulary[a]] * 8 + [vocabulary[b]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = likelihood.word_counts(docs)
    got = rows(likelihood.score(docs, counts, likelihood.frequent_words(counts), likelihood.new_model()))
    assert got[1].log_likelihood - got[9].log_likelihood == pytest.approx(np.log(8))


def test_words_looked_up_in_tasks_score_like_joined_ones(spark, monkeypatch):
    # Made-up words: the first ones are frequent, the others rare to a different degree.
    texts = [(i, " ".join(f"w{j}" for j in range(0, 600, 1 + i % 7))) for i in range(40)] + [(40, None), (41, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    counts = likelihood.word_counts(docs)
    frequent, model = likelihood.frequent_words(counts), likelihood.new_model()
    scores = []
    for most in (0, 100, 30_000):
        monkeypatch.setattr(likelihood, "COMMON", most)
        assert len(likelihood.common_words(counts)[0]) == min(most, 600)
        scores.append([r.log_likelihood for r in likelihood.score(docs, counts, frequent, model).orderBy("doc_id").collect()])
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_words_of_very_long_texts_hash_like_those_of_short_ones():
    text = b"some words " * (KEPT_POWERS // 10)
    assert len(text) > KEPT_POWERS
    assert set(word_hashes([text])[0].tolist()) == set(word_hashes([b"some words"])[0].tolist())


def test_every_place_is_trained_on(spark):
    text = " ".join(f"w{i}" for i in range(16))
    docs = spark.createDataFrame([(i, text) for i in range(100)], "doc_id long, text string")
    bias = likelihood.train(docs, likelihood.frequent_words(likelihood.word_counts(docs)))["bias"]
    assert bias[:16].min() > bias[16:].max()


def test_repeated_lines_weigh_by_their_length(spark):
    long = " ".join(f"the word{i}" for i in range(40))
    texts = [f"see the end of it\n{long}\nsee the end of it", f"see the end of it\n{long}\n{long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows(quality.measured(docs).select("doc_id", "quality.broken"))
    assert got[0].broken == [] and "dup_line_share" in got[1].broken


def test_long_credentials_are_masked_whole(spark):
    # Keys made up for the test.
    keys = ["aB3" * 67, "/Zk9" * 86 + "==", "x" * 300 + "Y7"]
    docs = spark.createDataFrame([(i, f"key {k} end", f"s{i}") for i, k in enumerate(keys)],
                                 "doc_id long, text string, source string")
    assert [r.text for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()] == ["key <secret> end"] * 3


def test_items_with_one_template_are_told_apart(spark):
    item = "Tom has {} apples and buys {} more at the shop, then he gives {} away. How many apples are left?"
    text = "It was late in the day. " + item.format(9, 4, 3)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item.format(5, 5, 5)), (2, item.format(9, 4, 3))], "item_id long, text string")
    assert [(r.item_id, r.n_changed) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(2, 0)]


def test_short_and_value_rich_items_are_found_at_every_place(spark):
    items = ["What is 7 times 8?", "Which river flows through the old town of Bern today?",
             "In 1815 Anna Maria Keller, Hans Peter Meier and 12 Swiss met Karl Emil Frey, 31, "
             "Rosa Luise Graf, 28, in Basel on 5 May 1816 at 10"]
    texts = [f"{'so ' * k}they asked: {item} Nobody knew." for item in items for k in range(4)] + ["What is 7 times 9?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(4 * i + k, i) for i in range(3) for k in range(4)}


def test_a_secret_of_one_repository_is_live(spark):
    # Values made up for the test.
    shared, copied = "Zk3" + "aB7q" * 9, "Qw9" + "xY2z" * 9
    docs = spark.createDataFrame([(i, f"{shared} {copied if i else ''}", "r0", f"o{i}") for i in range(4)]
                                 + [(i, copied, f"r{i}", f"o{i}") for i in range(4, 7)],
                                 "doc_id long, text string, repo string, owner string")
    got = rows(secrets.find_secrets(docs, "repo", "owner"))
    assert [(len(got[i].live), got[i].n_copied) for i in range(7)] == [(1, 0)] + [(1, 1)] * 3 + [(0, 1)] * 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near.link_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert secrets.find_secrets(none).count() == 0


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}


def test_names_at_the_start_of_sentences_may_change(spark):
    item = "Tom has 12 apples in a bag. Anna gives him 7 more apples. Tom eats 3 of them. Anna takes 2 back. Who has more?"
    texts = [item, item.replace("Tom", "Karl").replace("Anna", "Maria"), item.replace("Tom", "Karl", 1).replace("Anna", "Eva", 1)]
    assert leaks(spark, texts, [item]) == {(0, 0), (1, 0)}


def test_numbers_that_are_equal_by_chance_may_part(spark):
    item = "A farmer has 5 apples and picks 5 more in the garden, then gives 5 of them away. How many apples are left?"
    assert leaks(spark, [item.replace("5", "9", 1).replace("5", "4", 1)], [item]) == {(0, 0)}


def test_short_items_must_stand_alone(spark):
    texts = ["They live in Paris now and like it.", "The capital of France? Paris. Everybody knew.", "Paris", "in paris\nPARIS\nagain"]
    assert leaks(spark, texts, ["Paris"]) == {(1, 0), (2, 0), (3, 0)}


def test_stages_keep_rows_and_columns_whatever_they_are_called(spark):
    # A credential made up for the test.
    text = " ".join(f"the word{i}" for i in range(40)) + " password = 'hunter22'"
    schema = "doc_id long, text string, source string, n_chars int, quality string, spans string, text_id long, _s int, lang string"
    docs = spark.createDataFrame([(1, text, "s", len(text), "q", "p", 5, 6, "en")] * 2
                                 + [(1, "short", "s", 5, "q", "p", 5, 6, None), (2, None, None, None, None, None, None, None, None)], schema)
    good = quality.keep_good_documents(docs)
    assert good.columns == docs.columns and [r.quality for r in good.collect()] == ["q", "q"]
    masked = secrets.mask_secrets(docs)
    assert masked.schema.names == docs.schema.names
    assert sorted((r.text or "", r.n_chars or 0, r._s or 0) for r in masked.collect()) == sorted(
        [(text.replace("password = 'hunter22", "<secret>"), len(text) - 12, 6)] * 2 + [("short", 5, 6), ("", 0, 0)])
    assert near.keep_one_of_each(docs).count() == 4


def test_texts_in_languages_without_a_word_list_are_kept(spark):
    text = " ".join(f"slowo{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "pl"), (2, text, "en"), (3, text, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.keep_good_documents(docs).collect()] == [1]
