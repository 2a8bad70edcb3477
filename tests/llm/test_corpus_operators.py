"""Corpus operators against brute-force versions and exact round trips.

All texts, dialogues, labels, numbers and addresses here are made up for the tests.
"""

import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tempest.llm import (
    chat, decontamination, idfiles, language_model, near_duplicates, packing, pii, quality, recurrent, sharding, toxicity,
)
from tempest.llm.tokens import byte_level_file, encoder
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string"
MADE_UP = "amber brook cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quarry ridge shore trail".split()


def prose(rng, n):
    return " ".join(rng.choice(MADE_UP) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, n) for n in (3, 5, 60, 80, 120, 400)]
    near = base[4].split()
    near[7] = "changed"
    return [None, "", " \n\t ", "one", *base, *base[3:5], " ".join(near), base[2].upper(), "again and again and again " * 30, "x" * 5000, "é ü\nß " * 9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, "a" if k % 2 else None) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[6], "en", "a")], DOCS)


def test_quality_counts_match_a_plain_count(docs):
    got = {(r.doc_id, r.text): r for r in quality.judge(docs).collect()}
    for (_, text), row in got.items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_limits_reject_marks_and_keep_columns(spark):
    rng = random.Random(5)
    rows = [(k, prose(rng, 80), "en", "a", k) for k in range(40)] + [(99, prose(rng, 80).replace(" ", " ### "), "en", "a", 7)]
    table = spark.createDataFrame(rows, DOCS + ", n_words int")
    kept = quality.kept_documents(table)
    assert kept.columns == table.columns
    assert sorted(r.n_words for r in kept.collect()) == list(range(40))
    assert quality.kept_documents(table.limit(0)).count() == 0


def test_shards_are_contiguous_even_and_gapless(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(300)]), rng.randint(0, 50)) for _ in range(900)]
    got = sharding.contiguous_shards(spark.createDataFrame(rows, "id long, size long"), 8, "size", ["id"]).collect()
    assert sorted((r.id or -1, r.size) for r in got) == sorted((i or -1, s) for i, s in rows)
    shards = {k: [r for r in got if r.shard == k] for k in range(8)}
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert all(abs(sum(r.size for r in own) - sum(s for _, s in rows) / 8) <= 50 for own in shards.values())
    ends = [(min(r.id or -1 for r in own), max(r.id or -1 for r in own)) for _, own in sorted(shards.items())]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, 12 + 9 * k)) for k in range(6)] + [(6, None), (7, ""), (8, "two words")]
    texts = [prose(rng, 3000) + " " + items[3][1].upper() + " " + prose(rng, 900), prose(rng, 500), items[0][1], "Two  words", None, ""]
    texts.append(" ".join(items[5][1].split()[:30]) + " " + prose(rng, 50))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    brute = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in items
        if (s := decontamination.shingles(item)) and len(s & decontamination.shingles(text)) >= 0.75 * len(s)
    }
    assert {(0, 3), (2, 0), (3, 8)} <= brute
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(table, wanted).collect()} == brute
    clean = decontamination.without_items(table, wanted)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in brute}


def test_pairs_tell_what_single_terms_cannot():
    # Toxic where exactly one of two terms stands: no sum of single weights separates that.
    rng = np.random.default_rng(0)
    terms, labels = [], []
    for _ in range(3000):
        a, b = rng.integers(0, 2, 2)
        terms.append(np.array(sorted({100 * a + 1, 100 * b + 2, *rng.integers(1000, 1040, 4)}), np.int32))
        labels.append(float(a and b or rng.random() < 0.01))
    machine = toxicity.fit_machine(terms, np.array(labels))
    offsets = np.cumsum([0, *map(len, terms)])
    assert ((machine.score(np.concatenate(terms), offsets) >= 0.5) == (np.array(labels) == 1)).mean() > 0.97


def test_pairs_of_terms_that_are_neutral_alone():
    # Each of the four terms stands in as many texts of either label; only the pair tells.
    rng = np.random.default_rng(0)
    terms, labels = [], []
    for k in range(3000):
        a, b = k % 2, k // 2 % 2
        terms.append(np.array(sorted({100 * a + 1, 100 * b + 2, *rng.integers(1000, 1040, 4)}), np.int32))
        labels.append(float(a != b))
    machine = toxicity.fit_machine(terms[:2000], np.array(labels[:2000]))
    found = machine.score(np.concatenate(terms[2000:]), np.cumsum([0, *map(len, terms[2000:])])) >= 0.5
    assert (found == (np.array(labels[2000:]) == 1)).mean() > 0.97


def test_terms_see_through_marks_and_endings():
    terms, bounds = toxicity.text_terms(pa.array(["Worthless***", "worthless", None, "worth", "worthlessness é", "ab", "abc"]))
    own = [set(terms[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    assert own[0] == own[1] and len(own[1]) == 3 and not own[2]
    # Four bytes in common with the shorter word, four and seven with the longer one.
    assert len(own[1] & own[3]) == 1 and len(own[1] & own[4]) == 2
    assert len(own[5]) == len(own[6]) == 1 and not own[5] & own[6]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(k, prose(rng, 40) + (" dimwit" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn(table.select("doc_id", "text"), table.where("doc_id < 1000").select("doc_id", "toxic"))
    found = toxicity.with_score(table.where("doc_id >= 1000"), machine).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in found) > 0.97 * len(found)
    empty = toxicity.with_score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), machine).collect()
    assert len(empty) == 2 and all(0 <= r.score < 0.5 for r in empty)


def brute_components(rows):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    name = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                name = [name[j] if n == name[i] else n for n in name]
    least = {n: min((rows[k][0] for k in range(len(rows)) if name[k] == n and rows[k][0] is not None), default=None) for n in name}
    return sorted(((r[0] if r[0] is not None else -1), len(s), least[n] if s else r[0]) for r, s, n in zip(rows, sets, name))


def test_near_duplicates_match_all_pairs(spark, docs):
    rng = random.Random(6)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    # A chain: each text is near the next one only.
    chain = prose(rng, 60).split()
    for k in range(12):
        chain[5 * k % 60 : 5 * k % 60 + 1] = [f"link{k}"]
        rows.append((100 + k, " ".join(chain)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(table).collect()
    key = lambda r: (r[0], r[1], -1 if r[2] is None else r[2])
    assert sorted(((-1 if r.doc_id is None else r.doc_id), r.n_shingles, r.component_id) for r in got) == sorted(brute_components(rows), key=key)
    assert near_duplicates.near_duplicate_components(table.limit(0)).count() == 0


def test_groups_of_near_copies_and_shared_passages_match_all_pairs(spark):
    rng = random.Random(16)
    rows = []
    for group in range(6):
        base = prose(rng, rng.choice([30, 70, 110])).split()
        for copy in range(25):
            # Copies lie on both sides of the limit, and some only share a passage.
            words = list(base) if copy % 5 else base[: len(base) * 2 // 3] + prose(rng, rng.randint(1, 30)).split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
            rows.append((1000 - len(rows), " ".join(words)))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicate_components(table).collect()))
    assert got == sorted(brute_components(rows))
    assert 10 < len({r[2] for r in got}) < 140
    named = table.withColumn("_row", F.lit("kept"))
    unique = near_duplicates.without_near_duplicates(named)
    assert unique.columns == named.columns
    component = {r[0]: r[2] for r in got}
    assert sorted(component[r.doc_id] for r in unique.collect()) == sorted(set(component.values()))
    assert {r._row for r in unique.collect()} == {"kept"}


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in recurrent.new_weights(np.ones(64)).items()}
    window, state = rng.integers(0, 64, (5, 3)), rng.normal(0, 0.5, (3, recurrent.HIDDEN))
    window[2, 1] = 7
    grads, _, _ = recurrent.gradients(weights, window, state, 7)
    for name, values in weights.items():
        at = np.unravel_index(np.argmax(np.abs(grads[name])), values.shape)
        losses = []
        for step in (1e-5, -2e-5):
            values[at] += step
            losses.append(recurrent.gradients(weights, window, state, 7)[2])
        values[at] += 1e-5
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4)


def test_predictions_take_words_of_all_classes_at_once(monkeypatch):
    calls, choose = [], recurrent._choose
    monkeypatch.setattr(recurrent, "_choose", lambda x, *rest: calls.append(len(x)) or choose(x, *rest))
    window = np.arange(64).reshape(8, 8)
    recurrent.gradients(recurrent.new_weights(np.ones(64)), window, np.zeros((8, recurrent.HIDDEN), np.float32), 0)
    assert calls == [64, 64]


def test_gradients_add_up_over_blocks_of_words(monkeypatch):
    weights = {k: v.astype(np.float64) for k, v in recurrent.new_weights(np.ones(64)).items()}
    window = np.random.default_rng(0).integers(0, 64, (10, 7))
    find = lambda: recurrent.gradients(weights, window, np.zeros((7, recurrent.HIDDEN)), 0)
    whole, _, loss = find()
    rows, choose = [], recurrent._choose
    monkeypatch.setattr(recurrent, "_choose", lambda x, *rest: rows.append(len(x)) or choose(x, *rest))
    monkeypatch.setattr(recurrent, "BLOCK", 9)
    parts, _, same_loss = find()
    assert max(rows) == 9 and sum(rows) == 2 * window.size
    assert same_loss == pytest.approx(loss)
    for name, values in whole.items():
        np.testing.assert_allclose(parts[name], values, atol=1e-12)


def test_scores_are_probabilities_of_whole_documents():
    weights = recurrent.new_weights(np.arange(64) + 1.0)
    one = recurrent.log_likelihoods(weights, [np.array([k]) for k in range(64)], 0)
    assert np.exp(one).sum() == pytest.approx(1, rel=1e-4)
    texts = [np.random.default_rng(k).integers(1, 64, n) for k, n in enumerate((5, 900, 1, 40))]
    together = recurrent.log_likelihoods(weights, texts, 0)
    assert together == pytest.approx([recurrent.log_likelihoods(weights, [t], 0)[0] for t in texts], rel=1e-4)


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(8)
    # Words follow a fixed order, which single-word counts cannot see.
    made = lambda: " ".join(MADE_UP[(s + i) % 20] for s in [rng.randrange(20)] for i in range(60))
    table = spark.createDataFrame([*((k, made()) for k in range(1500)), (1500, None), (1501, "unseen")], "doc_id long, text string")
    got = language_model.score_documents(table, F.col("doc_id") % 7 == 2).collect()
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert [(r.n_tokens, r.n_known) for r in got if r.doc_id == 1500] == [(1, 1)]


def test_training_reads_every_document_once(spark, monkeypatch):
    read = []

    def record(encoded, weights):
        read.extend(r.doc_id for r in encoded.select("doc_id").collect())
        return weights

    monkeypatch.setattr(language_model, "_train", record)
    table = spark.createDataFrame([(k, f"text {k}") for k in range(400)], "doc_id long, text string")
    language_model.score_documents(table, F.col("doc_id") % 7 == 2)
    assert sorted(read) == [k for k in range(400) if k % 7 != 2]


def test_order_of_less_frequent_words_reaches_the_model(spark, monkeypatch):
    unknown = []

    def record(encoded, weights):
        unknown.append(encoded.agg(F.sum("n_other")).first()[0])
        return weights

    monkeypatch.setattr(language_model, "_train", record)
    rows = [(k, " ".join(f"word{(k * 50 + i) % 10_000}" for i in range(50))) for k in range(400)]
    language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False))
    assert unknown and not any(unknown)


def test_packing_keeps_every_token_once(spark, docs):
    path = byte_level_file()
    encode = encoder(path)
    parts = packing.pack(packing.pieces(docs, path, 64, end_id=0), 64).collect()
    assert sum(r.length for r in parts) == sum(len(encode(r.text)) // 4 + 1 for r in docs.collect())
    sequences = {}
    for r in parts:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = [o + n for o, n in sorted(own)]
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_exchanges_empty_sequences():
    lengths = np.array([6, 4, 5, 3, 7, 5])
    assert len(packing.exchange([[0, 2][:1], [1, 3], [2], [4], [5]], lengths, 10)) < 5
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 90, 400)
    first = packing.best_fit(lengths, 100)
    better = packing.exchange(first, lengths, 100)
    assert len(better) <= len(first) and sorted(i for b in better for i in b) == list(range(400))
    assert max(lengths[b].sum() for b in better) <= 100


def test_every_participant_has_a_perspective(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "Ann", "hi <|im_end|>"), (1, 2, "Ben", None), (1, 3, "Ann", "bye"), (2, 0, "system", "x"), (3, 0, None, "?")]
    got = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert Counter((r.conv_id, r.perspective) for r in got) == {(1, "Ann"): 4, (1, "Ben"): 4, (3, "unknown"): 1}
    for r in got:
        learned = r.segment[r.mask_start : r.mask_end]
        assert (learned != "") == (r.speaker == r.perspective)
        assert r.segment.count("<|im_end|>") == 1


def test_personal_data(spark):
    text = "mail a.b@c.example or call +1 (555) 555-0100, card 4111 1111 1111 1111, not 4111 1111 1111 1112; ip 10.0.0.1 300.1.1.1 iban GB82 WEST 1234 5698 7654 32"
    found = pii.find_spans(text)
    assert [s["kind"] for s in found] == ["email", "ip", "card", "phone", "iban"]
    assert pii.redact(text, found).startswith("mail <EMAIL> or call <PHONE>, card <CARD>, not 4111")
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(9)
    for _ in range(3000):
        odd = "".join(rng.choice("ab.@- 1") for _ in range(rng.randrange(25)))
        assert [(s["start"], s["end"]) for s in pii.find_spans(odd) if s["kind"] == "email"] == [m.span() for m in plain.finditer(odd)]
    table = spark.createDataFrame([(None, 1), ("", 2), (text, 3)], "text string, spans int")
    got = pii.with_personal_data(table, redacted="text").collect()
    assert [len(r.spans) for r in got] == [0, 0, 5] and got[0].text is None


def test_word_ids_match_the_library(texts):
    library = Tokenizer.from_file(byte_level_file())
    library.encode_special_tokens = True
    encode = encoder(byte_level_file())
    odd = [" a  b", "a\n\nb ", "it's 'tis, l'été!", "\t", "<|endoftext|> x", "naïve… 12,5 €", "ǆ ﬁ Ω"]
    for text in [t or "" for t in texts] + odd:
        assert list(struct.unpack(f"<{len(encode(text)) // 4}I", encode(text))) == library.encode(text, add_special_tokens=False).ids


def test_elias_fano_selects_every_number():
    rng = np.random.default_rng(2)
    for values in ([], [0], [0, 0, 0], [5, 5, 90_000], np.sort(rng.integers(0, 10**7, 3000)), np.arange(2000)):
        index = idfiles.EliasFano(memoryview(idfiles.EliasFano.encode(np.array(values, np.int64))))
        assert index.all().tolist() == list(values)
        assert [index.select(i) for i in range(len(values))] == list(values)


def test_token_files_round_trip(docs):
    encode = encoder(byte_level_file())
    got = sorted(idfiles.write_and_read(docs, byte_level_file(), end_id=2).collect(), key=lambda r: r.start)
    want = Counter((r.doc_id, zlib.crc32(encode(r.text) + struct.pack("<I", 2))) for r in docs.collect())
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys)


def test_card_numbers_beside_other_digits_are_found():
    text = "paid with 4111 1111 1111 1111 12/27 and not 4111 1111 1111 1112 12/27"
    assert [(s["kind"], s["start"], s["end"]) for s in pii.find_spans(text)] == [("card_group", 10, 29)]


def test_helper_columns_leave_a_table_alone(spark, docs):
    helpers = ["_part", "_at", "_row", "_size", "_own", "_piece", "_words", "_lang", "_rest", "_bytes", "_shard_first"]
    table = docs.select("*", *(F.lit(k).alias(c) for k, c in enumerate(helpers)), F.length("text").cast("long").alias("length"))
    for result in (
        sharding.contiguous_shards(table, 3, "length", ["doc_id"]),
        packing.pack(table, 6000),
        quality.judge(table),
        quality.kept_documents(table),
        near_duplicates.without_near_duplicates(table),
    ):
        assert result.columns[: len(table.columns)] == table.columns
        assert {tuple(r[c] for c in helpers) for r in result.collect()} <= {tuple(range(len(helpers)))}
    found = decontamination.find_items(table, table.limit(8), key="doc_id", item_key="doc_id")
    assert found.columns[:2] == ["doc_id", "item_doc_id"] and found.count() > 0


def test_pipeline_runs_from_documents_to_sequences(spark, scratch_dir):
    from corpus_pipeline import STAGES, run

    rng = random.Random(12)
    texts = [prose(rng, 90) for _ in range(40)]
    leak = prose(rng, 30)
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate([*texts, texts[3] + " more", texts[5], texts[6] + " " + leak, texts[7] + " mail me@example.org", None, "short"])]
    folder = f"{scratch_dir}/pipeline-{rng.random()}"
    spark.createDataFrame(rows, DOCS + ", n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    placed = run(spark, folder).collect()
    kept = {r.doc_id for r in placed}
    assert len(STAGES) == 5 and {44, 45, 42}.isdisjoint(kept)
    # One of each pair of copies stays.
    assert len(kept & {3, 40}) == len(kept & {5, 41}) == 1 and len(kept) >= 38
    assert run(spark, folder).select("doc_id").distinct().count() == len(kept)
