"""Corpus operations against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import base64
import gc
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import quality
from vitrine.llm.byte_bpe import ByteBPE, decode_ids, encode_texts
from vitrine.llm.language_id import ByteTagger, train, with_language
from vitrine.llm.mixing import mix_sources
from vitrine.llm.neural_lm import SHARED, LogBilinear, Places, score_texts
from vitrine.llm.quality import rule_quality
from vitrine.llm.sharding import shard_texts, smallest_capacity
from vitrine.llm.similarity_join import distinct_texts, near_points, similar_texts
from vitrine.llm.surrogates import collisions, replace_entities, with_surrogates
from vitrine.llm.tables import read_table
from vitrine.llm.warc import derivatives, digest, read_record
from vitrine.llm.winnowing import fingerprint, likeness, with_next

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(25)]
    out: list[str | None] = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d e", "x" * 5000, *base, *base[:5]]
    for text in base[:15]:  # near copies with one to four words changed
        for n in range(1, 5):
            words = text.split()
            for _ in range(n):
                words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(_texts())], SCHEMA)


@pytest.fixture(scope="module")
def ranks() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_equal_all_pairs(docs):
    sets = [_shingles(t) for t in _texts()]
    label = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_rows_without_or_with_repeated_id_are_kept_once(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(400)], k=100)) for _ in range(4))
    rows = [(None, a), (None, f"{a} more"), (7, b), (7, b), (7, c), (3, d), (None, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in distinct_texts(docs).collect()]
    assert len(kept) == 5 and {(7, b), (7, c), (3, d), (None, None)} < set(kept) and {(None, a), (None, f"{a} more")} & set(kept)
    named = spark.createDataFrame([(None, a), (5, f"{a} more")], "doc_id long, text string")
    assert [r.component_id for r in similar_texts(named).collect()] == [5, 5]


def test_tree_search_equals_all_pairs():
    rng = np.random.default_rng(1)
    counts = rng.poisson(2, (150, 256)).astype(np.int32)
    counts[75:] = np.maximum(counts[:75] + rng.integers(-1, 2, (75, 256)) * (rng.random((75, 256)) < 0.1), 0)
    size, label = counts.sum(axis=1), np.arange(150) % 40
    want = {(a, b) for a, b in combinations(range(150), 2) if label[a] != label[b]
            and 180 * np.minimum(counts[a], counts[b]).sum() >= 80 * (size[a] + size[b])}
    x, y = near_points(counts, size, label, 80)
    assert want and {tuple(sorted(p)) for p in zip(x.tolist(), y.tolist(), strict=True)} == want


def test_quality_figures_equal_plain_count(docs):
    trusted = docs.where("doc_id % 2 = 0")
    for row in rule_quality(docs, trusted).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {j for i, w in enumerate(windows) if w in often for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_table_does_not_grow_with_the_corpus(docs):
    trusted = docs.where("doc_id % 2 = 0").select("doc_id")
    more = docs.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 200))
    assert len(quality.log_ratios(more, trusted)) == len(quality.log_ratios(docs, trusted)) == quality.BUCKETS


def test_quality_scores_equal_plain_counts(docs):
    words = [WORD.findall(t or "") for t in _texts()]
    features = [[*w, *zip(w, w[1:], strict=False)] for w in words]  # far fewer than buckets, so hardly any two share one
    every, good = (Counter(f for part in features[::step] for f in part) for step in (1, 2))
    share = good.total() / every.total()
    ratio = {f: np.log((good[f] / share + quality.SMOOTHING) / (n + quality.SMOOTHING)) for f, n in every.items()}
    got = {r.doc_id: r.score for r in rule_quality(docs, docs.where("doc_id % 2 = 0")).collect()}
    assert got == pytest.approx({i: sum(ratio[f] for f in part) / max(1, len(part)) for i, part in enumerate(features)}, abs=0.05)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_verdicts_hold_as_the_corpus_grows(spark, data_dir, size):
    docs, labels = (read_table(spark, os.path.join(data_dir, size), name) for name in ("documents", "labels"))
    trusted = labels.where("quality = 1 and toxic = 0 and crc32(cast(doc_id as string)) % 5 <> 0")
    judged = rule_quality(docs, trusted).where("not base_failed").join(labels, "doc_id").join(trusted.select("doc_id"), "doc_id", "left_anti")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] <= 0.03 and kept[1] >= 0.97


def test_bpe_equals_tiktoken_and_round_trips(docs, ranks):
    import tiktoken

    with open(ranks, "rb") as file:
        coder = ByteBPE(file.read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=coder.rank, special_tokens={})
    rng = random.Random(2)
    parts = ["a", " ", "aa", "the", "é", "漢", "🙂", "\n", "'s", "0", "$", "  ", "Aa", "ing", "xx", " ", "<|endoftext|>"]
    for text in ["", "a" * 3000, *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500))]:
        assert coder.encode(text) == other.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()
    assert all((r.text or "").encode() == r.decoded for r in decode_ids(encode_texts(docs, ranks), ranks).collect())
    assert all((r.text or "").encode() == r.decoded for r in encode_texts(docs, ranks, decoded=True).collect())


def test_language_gradients_and_held_out_accuracy(spark):
    model = ByteTagger(["a", "b"], hidden=3)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    rows = model.rows(np.frombuffer(b"abcdefg", np.uint8), np.array([0, 3]), np.array([3, 7]))
    target = np.array([0, 1])

    def loss() -> float:
        chance = model.label(*rows)[:, np.arange(2), target]
        return -(np.log(chance) * (np.arange(4)[:, None] < rows[2])).sum() / 7

    for name, gradient in model.gradients(*rows, target).items():
        flat = model.weights[name].reshape(-1)
        i = int(np.abs(gradient).argmax())
        flat[i] += 1e-5
        up = loss()
        flat[i] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient.reshape(-1)[i], rel=1e-4)
        flat[i] += 1e-5

    rng = random.Random(3)
    parts = {"x": ["ing", "the", "wh", "er"], "y": ["eau", "ch", "oi", "que"]}
    made = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang) for i in range(60) for lang in "xy"]
    docs = spark.createDataFrame([*made, (60, None, None), (61, "12 34 !", None), (62, "", "x")], "doc_id long, text string, lang string")
    out = with_language(docs, train(docs.where("doc_id < 30"))).collect()
    assert all(r.lang_pred == r.lang for r in out if 30 <= r.doc_id < 60)
    assert all(r.lang_pred == "und" and r.lang_score == 0 for r in out if r.doc_id >= 60)


def test_surrogates_keep_format_and_stay_distinct(spark):
    text = "Mrs Anna Berg, anna.b7@mail.example.org, +1 (212) 555-0199, 4111 1111 1111 1111, 10.0.0.7; Mrs Anna Berg"
    new, found = replace_entities(text, b"key")
    assert [k for k, _, _ in found] == ["name", "email", "phone", "card", "ip", "name"]
    assert found[0][2] == found[-1][2] and not any(old in new for _, old, _ in found)
    digits = [int(c) for c in found[3][2] if c.isdigit()]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert replace_entities("A clean text, 12 apples.", b"key") == ("A clean text, 12 apples.", [])
    long = "ab1." * 100_000
    new, found = replace_entities(f"{long} x@mail.example.org {long}", b"key")
    assert [k for k, _, _ in found] == ["email"] and new.startswith(long) and new.endswith(long)
    new, found = replace_entities("7" * 100_000, b"key")
    assert [k for k, _, _ in found] == ["token"] and len(new) == 100_000
    docs = spark.range(3000).selectExpr("id doc_id", "concat('call +1 (212) 555-', lpad(id, 4, '0'), ' or 10.0.', id % 200, '.1') text")
    replaced = with_surrogates(docs, "key")
    assert replaced.select("text").distinct().count() == 3000
    assert collisions(replaced).isEmpty()


#: Numbers made up for the test, in forms of several countries.
PHONES = ["+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "+33612345678", "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+49 30 1234567",
          "+49 (0)30 1234567", "030 1234567", "(030) 1234567", "0171/1234567", "089 12 34 56", "+34 612 34 56 78", "612 34 56 78", "612-345-678", "+1 (212) 555-0199",
          "212-555-0199", "020 7946 0958", "+44 20 7946 0958"]
ADDRESSES = ["2001:db8:85a3:0:0:8a2e:370:7334", "2001:db8::8a2e:370:7334", "fe80::1", "2001:DB8::", "192.0.2.17"]


@pytest.mark.parametrize(("kind", "entity"), [("phone", p) for p in PHONES] + [("ip", a) for a in ADDRESSES])
def test_phone_and_address_forms_are_replaced(kind, entity):
    text, found = replace_entities(f"Write to {entity}, or wait.", b"key")
    assert [(k, e) for k, e, _ in found] == [(kind, entity)] and entity not in text
    again = replace_entities(text, b"key")[1]
    assert [(k, e) for k, e, _ in again] == [(kind, found[0][2])]  # still of the same form


@pytest.mark.parametrize("plain", [
    "1234567", "612345678", "1 234 567 890", "612 345 678", "612.345.678", "01.02.2024 12:30", "2024-01-02 03:04:05", "0.12345678", "1,234,567.89", "12:30:45",
    "0900-1700", "std::vector", "x[::2]", "a::b", "00:1b:44:11:3a:b7", "3.14159 26535", "2020 2021 2022"])
def test_plain_numbers_stay(plain):
    assert replace_entities(f"It says {plain}, no more.", b"key") == (f"It says {plain}, no more.", [])


def test_language_model_beats_word_frequencies(spark):
    rng = random.Random(4)
    made = []
    for i in range(400):
        at, words = rng.randrange(20), []
        for _ in range(100):
            at = (at + rng.choice((1, 1, 1, 7))) % 20
            words.append(f"w{at}")
        made.append((i, " ".join(words), i % 10 == 0))
    out = score_texts(spark.createDataFrame([*made, (400, None, True), (401, "never seen", True)], "doc_id long, text string, held_out boolean"))
    rows = {r.doc_id: r for r in out.collect()}
    held = [r for r in rows.values() if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert len(rows) == 402 and rows[0].train_tokens == 360 * 101 and rows[400].n_tokens == 1
    assert (rows[401].n_tokens, rows[401].n_known) == (3, 1)
    assert rows[401].base_score == pytest.approx(2 * np.log10(0.1 / (36360 + 2.2)) + np.log10(360.1 / (36360 + 2.2)))


def test_model_probabilities_of_all_places_sum_to_one():
    rng = np.random.default_rng(1)
    rest = rng.integers(0, 50, SHARED)
    model = LogBilinear(Places(np.sort(rng.integers(0, 1 << 62, 700)), rng.integers(50, 5000, 700), rest, rest // 2))
    n = len(model.places.share)
    context = np.repeat(rng.integers(0, n + 1, (3, 1)), n, axis=1)
    assert np.exp(model.log_probabilities(context, np.arange(n)).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_model_tells_less_common_words_by_their_neighbours(spark):
    # 3,000 made-up words in pairs: the second word of a pair always follows the first.
    rng = random.Random(3)
    made = [(i, " ".join(f"a{k} b{k}" for k in rng.choices(range(1500), k=300)), i % 10 == 0) for i in range(600)]
    held = score_texts(spark.createDataFrame(made, "doc_id long, text string, held_out boolean")).where("held_out").agg(
        (F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).alias("gain")).first()
    assert held.gain > 0.2


def test_warc_records_read_back(spark):
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<title>T</title><script>no</script><p>A &amp; b</p><a href='/l'>c</a>"
    rows = derivatives(spark.createDataFrame([("<urn:1>", "http://a.example", "2025-01-01T00:00:00Z", page), (None, None, None, None)],
                                             "record_id string, target_uri string, warc_date string, response binary")).collect()
    assert len(rows) == 4
    for row in rows:
        headers, block = read_record(row.record)
        assert block.decode() == row.content and headers["WARC-Block-Digest"] == digest(block)
    assert rows[1].content == "T\nA & b\nc" and rows[1].refers_to == "<urn:1>"
    assert "http-header: Server: x" in rows[0].content and "outlink: /l" in rows[0].content


def test_workers_forget_a_vocabulary_that_other_tasks_do_not_need(spark, tmp_path):
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)))

    def coders(batches):
        gc.collect()
        held = sum(type(x).__name__ == "ByteBPE" for x in gc.get_objects())
        for batch in batches:
            yield pa.record_batch([pa.array([held] * len(batch))], ["held"])

    encode_texts(spark.createDataFrame([("abc",)] * 8, "text string"), str(ranks)).collect()
    assert {r.held for r in spark.range(0, 64, 1, 8).mapInArrow(coders, "held long").collect()} == {0}


def test_fingerprints_share_long_passages(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"a b c {passage} d"), (2, f"{passage} z y"), (3, ""), (4, None), (5, "a b")], "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "coalesce(text, '') text")
    rows = {r.doc_id: r for r in with_next(docs.withColumn("prints", fingerprint(docs.text)), ["text", "prints"])
            .selectExpr("*").withColumn("near", likeness(fingerprint(docs.text)["hash"], fingerprint(docs.text)["hash"])).collect()}
    assert {h.hash for h in rows[1].prints} & {h.hash for h in rows[2].prints}
    assert [rows[i].next_text for i in (5, 4, 3, 2, 1)] == [rows[i].text for i in (4, 3, 2, 1, 5)]
    assert all(r.near == 1 for r in rows.values()) and len(rows[5].prints) == 1 and not rows[3].prints


@pytest.mark.parametrize("text", ["".join(chr(0x4E00 + i * i % 5003) for i in range(300)), "alpha beta gammadelta", "x1y2" * 3 + "QmFzZTY0IGlzIG5vdCBhIHdvcmQ" * 4])
def test_texts_without_many_spaces_share_their_parts(spark, text):
    cut = text[:len(text) * 2 // 3] + "another end"
    row = spark.createDataFrame([(text, cut)], "a string, b string").select(
        F.size(fingerprint(F.col("a"))).alias("n"), likeness(fingerprint(F.col("a"))["hash"], fingerprint(F.col("b"))["hash"]).alias("near")).first()
    assert row.n > 1 and row.near > 0


def test_shards_are_as_small_as_possible(docs):
    rng = random.Random(6)
    for _ in range(200):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        cuts = (c for k in range(3) for c in combinations(range(1, len(sizes)), k))
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)), strict=True)) for c in cuts)
        assert smallest_capacity(np.array(sizes), 3) == best
    rows = shard_texts(docs, 4).collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    by_text = {}
    for r in rows:
        by_text.setdefault(_texts()[r.doc_id] or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values()) and {r.shard for r in rows} <= set(range(4))


def test_mix_uses_every_document_within_the_limit(docs):
    used = Counter(r.doc_id for r in mix_sources(docs, max_repeats=2.5).collect())
    assert set(used) == set(range(len(_texts()))) and max(used.values()) <= 3


def test_a_tiny_source_does_not_change_how_others_are_mixed(spark):
    def uses(rows: list[tuple]) -> Counter:
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _times string, _source int")
        out = mix_sources(docs).collect()
        assert all(r["_times"] == f"t{r.doc_id}" and r["_source"] == r.doc_id for r in out)
        return Counter(r.source for r in out)

    rows = [(i, "a b c d", "large" if i % 4 else "small", f"t{i}", i) for i in range(2000)]
    alone, joined = uses(rows), uses([*rows, (9000, "word", "", "t9000", 9000), (9001, None, None, "t9001", 9001)])
    assert alone["large"] == joined["large"] == 1500
    assert 700 <= alone["small"] <= 800 and abs(joined["small"] - alone["small"]) <= 10
    assert {"", None} <= set(joined)


def test_empty_tables(spark, ranks):
    empty = spark.createDataFrame([], SCHEMA)
    flagged = empty.selectExpr("doc_id", "text", "false held_out")
    for result in (similar_texts(empty), rule_quality(empty, empty), mix_sources(empty), encode_texts(empty, ranks), with_language(empty, train(empty)),
                   with_surrogates(empty, "k"), score_texts(flagged), shard_texts(empty), with_next(empty, ["text"])):
        assert result.count() == 0
