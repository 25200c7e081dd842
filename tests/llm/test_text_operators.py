"""The text operators against brute-force versions, on small rows made up here.

The rows include nulls in every column, empty and long texts, copies, repeated ids and extra
columns whose names the operators use themselves. Words, secrets and labels are invented.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stackframe.llm import decontamination, jobs, language_model, mixing, near_duplicates, quality_model, quality_rules, repeated_passages, secrets, token_files, toxicity
from stackframe.llm.components import connected_components
from stackframe.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, size long, hits int, start string"
WORDS = [a + b for a in ("ka", "lo", "mi", "été", "Zu", "ra") for b in ("n", "ster", "vo", "x.", "dd,", "")]


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    draw = random.Random(seed)
    line = lambda k: " ".join(draw.choices(WORDS, k=k))
    passage = line(25)
    texts: list[str | None] = [None, "", " \n\t", "ka", "ka lon", line(12_000)]
    while len(texts) < n:
        text = line(draw.randint(3, 90))
        kind = draw.randint(0, 5)
        if kind == 0:
            text = f"{text} {passage}\n{line(5)}"
        elif kind == 1:
            text = draw.choice([t for t in texts if t and len(t) < 3_000])
        elif kind == 2:
            words = draw.choice([t for t in texts if t and 40 < len(t) < 3_000] or [text]).split(" ")
            words[draw.randrange(len(words))] = "new"
            text = " ".join(words)
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(150)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, [None, "a", "b", "c"][i % 4], 7, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def odd(spark, docs):
    """The same rows with one repeated, one id on two texts, and a null id."""
    more = [(20, "mivo mivo ran", None, None, None, None, None), (None, "ka lon ka", None, "a", None, None, None)]
    return docs.union(docs.where("doc_id = 9")).union(spark.createDataFrame(more, SCHEMA))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_lose_no_link(docs, texts):
    sets = []
    for text in texts:
        w = words(lower(text))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


def test_large_groups_are_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    base = made_up_texts(7)[5].split(" ")[:200]
    rows = [(i, " ".join([*base[:i], "new", *base[i:]])) for i in range(40)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {k: 1 for k in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_text_statistics(docs, texts):
    found = by_id(quality_rules.text_statistics(docs, "doc_id"))
    for i, text in enumerate(texts):
        w, covered = words(text), set()
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        counts = Counter(windows)
        for k, window in enumerate(windows):
            if counts[window] > 1:
                covered |= set(range(k, k + 8))
        lines = [line for line in (text or "").split("\n") if words(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))


def test_rules_find_symbols(spark):
    text = " ".join(WORDS) + " "
    rows = [(i, text * 2 + f"end{i}" if i % 3 else (text + f"n{i} ").replace(" ", "## ")) for i in range(90)]
    docs = spark.createDataFrame([(i, " ".join(dict.fromkeys(t.split(" ")))) for i, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, quality int")
    found = by_id(quality_rules.apply_quality_rules(docs, labels))
    assert all(found[i].kept == (i % 3 > 0) for i in range(90))


def test_overlap_with_benchmark(spark, docs, texts):
    items = [(1, " ".join(words(texts[5])[40:60])), (12, "ka lon"), (3, None), (4, "never seen here"), (2, texts[30]), (2, texts[30])]
    found = by_id(decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id int, text string")))
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows: dict = {}
    for item, text in items:
        w = cut(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    for i, text in enumerate(texts):
        w, hit, named = cut(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    named |= own
        assert (found[i].n_words, found[i].n_hit, found[i]["items"], found[i].contaminated) == (len(w), len(hit), sorted(named), bool(hit))


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "one two gap three four"), (2, "four three two one"), (3, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id int, text string")
    exact = by_id(decontamination.benchmark_overlap(docs, items))
    near = by_id(decontamination.benchmark_overlap(docs, items, slack=1))
    assert [exact[i].contaminated for i in (1, 2, 3)] == [False, False, True]
    assert [near[i].contaminated for i in (1, 2, 3)] == [True, False, True]


def test_proximity_matches_without_the_rarest_word(spark):
    docs = spark.createDataFrame([(1, "one two gap four"), (2, "three"), (3, "one gap gap four")], "doc_id long, text string")
    found = by_id(decontamination.benchmark_overlap(docs, spark.createDataFrame([(1, "one two three four")], "item_id int, text string"), least_share=0.75))
    assert [found[i].contaminated for i in (1, 2, 3)] == [True, False, False]


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "zero one two three"), (2, "four")], "doc_id long, text string")
    found = by_id(decontamination.benchmark_overlap(docs, spark.createDataFrame([(None, "one two three")], "item_id int, text string")))
    assert [(found[i].n_hit, found[i]["items"], found[i].contaminated) for i in (1, 2)] == [(3, [], True), (0, [], False)]


def test_mix_meets_targets(docs, texts):
    mixed = mixing.mix_sources(docs, F.size(F.split("text", " ")), jobs.source_schedule)
    rows = mixed.select("document.*", F.col("size").alias("n"), "source_size", "target", "taken", "positions").drop("size").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.n
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.n and r.taken == r.n * len(r.positions) and all(0 <= p <= 1 for p in r.positions)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= max(r.n for r in rows if r.source == s) for s in sizes)
    order = [r.position for r in mixing.training_order(mixed).collect()]
    assert order == sorted(order)


def test_shares_stop_at_three_repeats():
    assert mixing.share_out({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 1, "c": 1}) == {"a": 30, "b": 85, "c": 85}


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path, file = scratch_path(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(odd, path, file, 2)
    coder = Tokenizer.from_file(file)
    rows = sorted(((r.doc_id is not None, r.doc_id, r.text) for r in odd.select("doc_id", "text").collect()), key=lambda r: r[:2])
    ids = Counter((r[1], tuple([*coder.encode(r[2] or "", add_special_tokens=False).ids, 2])) for r in rows)
    found = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == ids
    start = 0
    for r, (_, doc_id, _) in zip(found, rows, strict=True):
        assert (r.doc_id, r.start, r.ids_crc32) == (doc_id, start, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)))
        start += r.n_tokens
    assert token_files.read_documents(spark, path, [4])[4].tolist() == next(r.ids for r in found if r.doc_id == 4)


def test_repeats_are_cut(docs, texts):
    split, first = [words(t) for t in texts], {}
    for i, w in enumerate(split):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    found = by_id(repeated_passages.remove_repeats(docs))
    for i, w in enumerate(split):
        covered = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))


def test_secret_spans():
    vocabulary = secrets.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Invented strings, none of them a real credential.
    text = "été Api_Key: 'abcdefghijkl12' AKIAABCDEFGHIJKLMN password=short d41d8cd98f00b204e9800998ecf8427e x9Qz7Lk2Vb8Wn4Xc6Jd1Rt5 unbelievablylongword"
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_spans(text, vocabulary)]
    assert found == [("assign", "Api_Key: 'abcdefghijkl12"), ("access", "AKIAABCDEFGHIJKLMN"),
                     ("hex", "d41d8cd98f00b204e9800998ecf8427e"), ("random", "x9Qz7Lk2Vb8Wn4Xc6Jd1Rt5")]


def test_random_letters_of_one_case_are_secrets():
    vocabulary = secrets.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Invented strings, none of them a real credential.
    text = "xqzvkjwpgtbnhdfmrlcy and QZXVKJWPGTBNHDFMRLCY but internationalization"
    assert [text[a:b] for a, _, b in secrets.find_spans(text, vocabulary)] == ["xqzvkjwpgtbnhdfmrlcy", "QZXVKJWPGTBNHDFMRLCY"]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(500):
        w = draw.choices(WORDS, k=60)
        toxic, bad = int(i % 5 == 0), i % 4 == 0
        if toxic:
            w[draw.randrange(60)] = "grumpf" + draw.choice(["", "y", "ing", "o"])  # a made-up insult
        rows.append((i, " ".join(x + "#" for x in w) if bad else " ".join(w)))
        labels.append((i, int(not bad), toxic))
    return spark.createDataFrame([*rows, (900, None), (None, "ka")], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("score", "label", "limit"), [(toxicity.score_toxicity, "toxic", 0.5), (quality_model.score_quality, "quality", 0.3)])
def test_held_out_accuracy(labelled, score, label, limit):
    docs, labels = labelled
    found = by_id(score(docs, labels))
    assert len(found) == 502 and all(0 <= r.score <= 1 for r in found.values())
    truth = {r.doc_id: r[label] for r in labels.collect()}
    held = [i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out == (i in held) for i in truth)
    assert sum((found[i].score >= limit) == truth[i] for i in held) >= 0.95 * len(held)


def test_language_model(docs, texts):
    found = by_id(language_model.score_texts(docs))
    tokens = {i: [*words(lower(t)), None] for i, t in enumerate(texts)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i in tokens if i not in held for w in tokens[i])
    from math import log10

    for i, w in tokens.items():
        r, base = found[i], sum(log10((counts[x] + 1) / (counts.total() + len(counts) + 1)) for x in w)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(w), sum(counts[x] > 0 for x in w), counts.total())
        assert abs(r.base_score - base) < 1e-6 * max(1, -base) and r.score < 0


def test_odd_and_empty_tables(spark, odd, docs, tmp_path):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, None), (3, 0, 1)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "ka lon"), (None, None)], "item_id int, text string")
    runs = [near_duplicates.near_duplicate_groups, repeated_passages.remove_repeats, language_model.score_texts,
            lambda d: secrets.find_secrets(d, rank_file), lambda d: decontamination.benchmark_overlap(d, items),
            lambda d: quality_rules.apply_quality_rules(d, labels), lambda d: toxicity.score_toxicity(d, labels),
            lambda d: quality_model.score_quality(d, labels), lambda d: mixing.mix_sources(d, F.length("text"), jobs.source_schedule)]
    for run in runs:
        assert run(odd).count() == odd.count()
        assert run(docs.limit(0)).count() == 0


def test_secrets_as_found_by_trying_every_pair_of_spans():
    """Strings of random letters and digits, made up for the test, between words and known forms."""
    vocabulary, rng = secrets.load_vocabulary(jobs.tokenizer_file(jobs.SECRETS_VOCABULARY)), random.Random(3)

    def piece():
        letters = rng.choice(["abcdef0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"])
        return rng.choice(["", "token=", "AKIA", "password: ", "word "]) + "".join(rng.choices(letters, k=rng.choice([3, 12, 18, 32, 40])))

    for _ in range(300):
        text = rng.choice(["", " ", "é"]).join(piece() for _ in range(12))
        found = secrets.find_spans(text, vocabulary)
        known = [s for s in found if s[1] != 3]
        random_ones = {(m.start(), 3, m.end()) for m in secrets.CANDIDATE.finditer(text)
                       if not secrets.KNOWN_FORM.fullmatch(m[0]) and all(m.end() <= a or b <= m.start() for a, _, b in known)
                       and len(m[0]) < 2 * len(vocabulary.encode_ordinary(m[0]))}
        assert {s for s in found if s[1] == 3} == random_ones
