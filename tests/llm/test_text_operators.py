"""Text-corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from handover.llm import (
    bpe,
    exact_dedup,
    html_text,
    language_model,
    mixing,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from handover.llm.arrow import slices
from handover.sources.storage import fresh_dir

SCHEMA = "doc_id long, text string, source string, hash string, size int, bucket string"
LONG = "a passage of more than fifty bytes that several of the documents share, word for word"
TEXTS = [
    None, "", " \n\t ", "One two three", "one TWO three", "one two three", "É un", "é un", LONG, f"before it {LONG}",
    f"{LONG} and after it", LONG.upper(), "ha " * 3000, "line\nline\n \n \nline", "x" * 20000, "tie", "tie",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like the operators' own, nulls, repeats and very long texts."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "h", i, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def low(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates(docs):
    groups: dict[bytes, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(low(t), []).append(i)
    want = {
        (i, max(groups[low(t)]), len(groups[low(t)]), i == max(groups[low(t)]), hashlib.sha256(low(t)).hexdigest())
        for i, t in enumerate(TEXTS)
    }
    assert set(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_documents_without_a_copy_never_leave_spark(docs, capsys):
    exact_dedup.drop_duplicates(docs).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # the exact comparison of possible copies


def test_remembered_token_pairs_are_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_PAIRS", 2)
    letters = {c: i for i, c in enumerate("abcdefgh")}
    words = bpe.PrefixEncoder({"model": {"vocab": letters, "merges": []}})
    assert words.encode("abcdefgh").tolist() == list(range(8)) and len(words.compatible) <= 2


def test_a_full_filter_loses_no_duplicate(docs):
    small = exact_dedup.duplicate_groups(docs, max_bits=exact_dedup.BLOCK)
    assert small.exceptAll(exact_dedup.duplicate_groups(docs)).count() == 0


def test_copies_in_filters_merged_last_are_found(spark):
    """Eight tasks, merged by two twice, leave two filters to combine; each has one copy."""
    rows = spark.range(0, 8, 1, 8).select(F.unhex(F.sha2((F.col("id") % 7).cast("string"), 256)).alias("hash"))
    bits = np.frombuffer(exact_dedup.repeat_filter(rows, merged_at_once=2), np.uint8)
    hashes = [hashlib.sha256(str(i).encode()).digest() for i in range(7)]
    assert exact_dedup._may_repeat(hashes, bits).tolist() == [True] + [False] * 6


def test_near_duplicates_link_through_others(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int.from_bytes(simhash.fingerprint(low(t)), "big") for i, t in enumerate(TEXTS)}
    label = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            label[i] = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in found.items()} == label


def test_repeated_passages(docs):
    first: dict[bytes, int] = {}
    raw = [(t or "").encode() for t in TEXTS]
    for i, t in enumerate(raw):
        for p in range(len(t) - 49):
            first.setdefault(t[p : p + 50], i)
    want = {}
    for i, t in enumerate(raw):
        out = {q for p in range(len(t) - 49) if first[t[p : p + 50]] < i for q in range(p, p + 50)}
        want[i] = bytes(b for q, b in enumerate(t) if q not in out)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()} == want


def test_passage_in_every_document_is_dealt_out(spark):
    """Its edges reach into each document's own text, so the strings there all differ."""
    own = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(3000)]
    rows = [(i, 0, f"{t} {LONG} {t[::-1]}") for i, t in enumerate(own)]
    table = spark.createDataFrame(rows, "doc_id long, check long, text string").cache()
    common = suffix_dedup.common_anchors(table, 50, 0, 500)
    dealt = suffix_dedup.deal_strings(table, 50, 5000, common).where("part >= 0").groupBy("part").agg(F.sum("strings").alias("n"))
    assert len(common) and dealt.agg(F.max("n")).first()[0] <= 500
    found = []
    for most in (500, 10**9):
        covered: dict[int, set[int]] = {}
        for r in suffix_dedup.removed_spans(table, 50, most).collect():
            covered.setdefault(r.doc_id, set()).update(range(r.start, r.stop))
        found.append(covered)
    assert found[0] == found[1] and len(found[0]) == 2999


def test_cutting_a_text_needs_little_memory():
    data = np.random.default_rng(3).integers(97, 123, (2 << 20) + 66).astype(np.uint8)
    tracemalloc.start()
    suffix_dedup.cut_strings(suffix_dedup._words(data), np.array([2 << 20]), 50)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 64 << 20


def test_token_ids_equal_the_reference_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(docs, path)
    assert {r.doc_id: list(r.ids) for r in encoded.collect()} == {
        i: known.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)
    }
    assert {r.doc_id: r.text for r in bpe.decode_ids(encoded, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    words = bpe.encoder(path)
    for text in ("a<|endoftext|>b", "  two  spaces \n end ", "don't we'll", "aaaaaaaaaaaa", "日本 🎉", "\x85 x"):
        assert words.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_a_batch_is_freed_before_the_next_is_read():
    held = []

    def batches():
        before = pa.total_allocated_bytes()
        for _ in range(3):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.RecordBatch.from_arrays([pa.array(["x" * 1000] * 1000)], ["text"])

    assert sum(map(len, slices(batches()))) == 3000
    assert max(held) < 100_000


def test_mix_meets_its_budgets(docs):
    keyed = mixing.keyed_sizes(docs, 1)
    budgets = mixing.source_budgets(keyed)
    rows = budgets.collect()
    assert sum(r.target for r in rows) == pytest.approx(1.5 * sum(r.source_size for r in rows))
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in rows)
    mixed = mixing.mix(docs, mixing.source_cuts(keyed, budgets), 1)
    assert mixed.columns == docs.columns
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2


def test_text_statistics(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.text_statistics(docs).collect():
        words = word.findall(TEXTS[r.doc_id] or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {q for k, w in enumerate(windows) if count[w] > 1 for q in range(k, k + 8)}
        lines = [x for x in (TEXTS[r.doc_id] or "").split("\n") if word.search(x)]
        got = (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_what_the_labels_call_poor(spark):
    noisy = F.when(F.col("doc_id") % 7 == 0, F.lit(30)).otherwise(0)
    rows = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 30).alias("n_words")).select(
        "*", noisy.alias("n_symbols"), *[F.lit(1).alias(c) for c in ("word_chars", "n_dup_lines", "n_repeat_words", "n_loud")]
    )
    labelled = rows.withColumn("quality", (F.col("doc_id") % 7 != 0).cast("int"))
    rules = quality_rules.learn_rules(labelled)
    assert rules and labelled.where(quality_rules.verdict(rules) != (F.col("quality") == 1)).count() == 0
    assert quality_rules.learn_rules(labelled.where("quality = 1")) == []


def test_shards_are_even_and_maps_versioned(spark, docs):
    sizes = {s: (s * 7919) % 1000 + 1 for s in range(sharding.SLOTS)}
    start = sharding.even_map(5)
    even = sharding.rebalance(start, sizes)
    grown = sharding.rebalance(even, sizes, 6)
    load = Counter()
    for slot, shard in enumerate(grown.shards):
        load[shard] += sizes[slot]
    # No slot of the fullest shard is small enough to narrow the gap any further.
    fullest = max(load, key=load.get)
    smallest = min(sizes[slot] for slot, shard in enumerate(grown.shards) if shard == fullest)
    assert len(load) == 6 and load[fullest] - min(load.values()) <= smallest
    assert sum(a != b for a, b in zip(even.shards, grown.shards)) < sharding.SLOTS / 3
    path = fresh_dir(spark, "maps")
    for m in (start, even, grown):
        sharding.store_map(spark, m, path)
    assert sharding.load_map(spark, path) == grown and sharding.load_map(spark, path, 1) == even
    totals = {r.slot: r["rows"] for r in sharding.slot_totals(docs).collect()}
    by_shard: dict[int, list[int]] = {}
    for r in sharding.place(docs, even, totals).collect():
        by_shard.setdefault(r.shard, []).append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in by_shard.values())


def test_archives_give_back_what_was_written(spark):
    pages = [(1, "http://a/\r\n%0A", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\n" * 9)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_dir(spark, "archives"))
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {i: r.url for i, r in found.items()} == {i: u for i, u, _ in pages}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    assert bytes(found[1].payload).decode() == "<p>é</p>" and found[2].payload is None and found[2].payload_bytes == 9
    assert [bytes(r.payload).decode() for r in warc.fetch_records(index.where("page_id = 5")).collect()] == [pages[4][2]]


def test_archives_open_the_stores_that_spark_names():
    store, path = warc.open_store("s3a://bucket/archives/1.warc.zst?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "bucket/archives/1.warc.zst")
    for place in ("/data/a b", "file:/data/x", "file:///data/x", "hdfs://host:8020/x", "gs://bucket/x"):
        assert warc.store_uri(place) == place
    assert warc.open_store("/data/a b")[1] == "/data/a b"


def test_damaged_payloads_are_noticed():
    payload = b"<p>some text</p>"
    record = warc.warc_record(1, "http://a.example/", payload, warc.payload_digest(payload), None)
    assert [r["payload"] for r in warc.read_records(record)] == [payload]
    # Damage made up for the test: other bytes of the same length, and a cut frame.
    for damaged in (record.replace(b"some", b"same"), record[:-8]):
        with pytest.raises(ValueError, match="differs from its headers"):
            list(warc.read_records(damaged))


def test_main_text():
    page = """<html><body><nav><a href=x>Home</a></nav><div class="ad">Buy it</div><article><h1>Title &amp; more</h1>
      <p><b>First   line<br>goes on.<p>Second <a href=y>linked</a> part.</p></article>
      <div class="comments"><p>A reader's long remark that nobody asked for.</p></div><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst line goes on.\nSecond linked part."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("part", ["section", "div"])
def test_main_text_of_an_article_in_parts(part):
    lines = [f"{i} " + "some words of an article " * 20 for i in range(10)]
    halves = ["".join(f"<p>{t}</p>" for t in half) for half in (lines[:5], lines[5:])]
    page = f"""<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><div>By an author</div><{part}>{halves[0]}</{part}>
      <h2>Second part</h2><{part}>{halves[1]}</{part}><p>The <b>last</b> paragraph stands alone, has a <a href=y>link</a> and a break,<br>
      and is shorter than the others.</p></article><ul><li><a href=1>More</a><li><a href=2>Even more</a></ul>"""
    found = html_text.main_text(page).split("\n")
    last = "The last paragraph stands alone, has a link and a break, and is shorter than the others."
    assert found == ["Title", *(t.strip() for t in lines[:5]), "Second part", *(t.strip() for t in lines[5:]), last]


@pytest.mark.parametrize(
    "label", ["content has-sidebar", "no-sidebar", "post social-policy", "related-work", "notice", "navy", "widget", "comments"]
)
def test_class_names_do_not_remove_the_article(label):
    text = "some words of an article " * 20
    other = '<div class="sidebar">Aside</div><div class="site-footer">Below</div>'
    assert html_text.main_text(f'<div class="{label}"><p>{text}</p><p>{text}</p>{other}</div>') == f"{text.strip()}\n{text.strip()}"


def test_long_comments_are_left_out():
    text, remark = "some words of an article " * 20, "a remark of a reader " * 60
    remarks = f'<div id="comments" class="comments-area"><p>{remark}</p><p>{remark}</p></div>'
    assert html_text.main_text(f"<div><p>{text}</p></div>{remarks}") == text.strip()
    assert html_text.main_text(f'<div class="social"><article><p>{text}</p></article></div>{remarks}') == text.strip()


@pytest.mark.parametrize(
    "broken", ["<div>" * 60000 + "</p>" * 60000, "<a " * 200000, "<!" * 300000, "<p><td>" + "<h1>" * 150000, "<a '\">" * 100000 + '"']
)
def test_broken_pages_take_time_by_their_length(broken):
    """Each takes minutes if every tag looks through all that are open, or through the rest."""
    start = time.process_time()
    text = "some words of an article " * 20
    assert html_text.main_text(f"<article><p>{text}</p></article>{broken}").startswith(text.strip())
    assert time.process_time() - start < 20


def test_an_unclosed_quote_does_not_swallow_the_text():
    text = "some words of an article " * 20
    assert html_text.main_text(f'<div><p class="a>b">{text}</p><p title="x>{text}</p><p>{text}</p></div>') == "\n".join([text.strip()] * 3)


def test_recurrent_model_beats_word_counts(spark):
    rows = [(i, ("one two three four " if i % 2 else "uno dos tres cuatro ") * 40) for i in range(300)] + [(300, None)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    unseen = [r for r in found if r.held_out]
    assert len(found) == 301 and unseen
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_scores_count_every_token(docs):
    """Counts and the unigram score by hand; the texts hold ties, repeats and unseen words."""
    tokens = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", low(t)), None] for i, t in enumerate(TEXTS)}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    seen = Counter(w for i, words in tokens.items() if not held_out[i] for w in words)
    norm = seen.total() + 0.1 * (len(seen) + 1)
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert found.keys() == tokens.keys() and any(held_out.values())
    for i, words in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known) == (held_out[i], len(words), sum(w in seen for w in words))
        assert r.train_tokens == seen.total() and np.isfinite(r.score)
        assert r.base_score == pytest.approx(sum(np.log10((seen[w] + 0.1) / norm) for w in words))


def small_model(n_words: int) -> tuple[language_model.Vocabulary, language_model.Weights]:
    counts = np.sort(np.arange(n_words) % 97 + 8.0)[::-1]
    tails = np.full(language_model.TAILS, 5.0)
    words = pa.array([str(i).encode() for i in range(n_words)], pa.binary())
    vocab = language_model.Vocabulary(words, counts, n_words, int(counts.sum()), n_words, tails, tails)
    return vocab, language_model.first_weights(vocab)


def test_probabilities_of_all_words_add_up_to_one():
    vocab, weights = small_model(3000)
    weights["words"] *= 50
    symbols = np.arange(vocab.head + language_model.TAILS)
    for state in np.random.default_rng(1).normal(size=(3, language_model.UNITS)).astype(np.float32):
        logs, _ = language_model.outputs(weights, np.tile(state, (len(symbols), 1)), symbols)
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_a_word_is_weighed_against_few_alternatives():
    """Groups, the classes of one group, and the words of one class; never all classes."""
    vocab, weights = small_model(50_000)
    classes = len(weights["class_bias"])
    assert len(weights["group_bias"]) ** 2 <= classes
    weights["words"] *= 1e5  # sums of exponentials overflow unless the largest is taken off
    symbols = np.arange(vocab.head + language_model.TAILS)
    state = np.full((len(symbols), language_model.UNITS), 0.5, np.float32)
    assert np.exp(language_model.outputs(weights, state, symbols)[0]).sum() == pytest.approx(1, abs=1e-3)


def test_words_end_at_ascii_white_space_only():
    """Made-up texts with separators that are not white space here."""
    found = [None, "", " \t", "One TWO", "\x0b a\x1cb\x85c\xa0d  \r\n\x0cÉ\u2003e\n"]
    expected = [[*re.findall(r"[^\x20\x09-\x0D]+", low(t).decode()), ""] for t in found]
    assert language_model.tokens(pa.array(found, pa.string())).to_pylist() == expected


def test_gradients_match_small_changes_of_the_weights():
    vocab, weights = small_model(200)
    weights = {k: v.astype(np.float64) for k, v in weights.items()}
    symbols = np.random.default_rng(2).integers(0, 232, (5, 3)).astype(np.int32)
    start = np.zeros((3, language_model.UNITS))

    def loss() -> float:
        states, _ = language_model.run_window(weights, symbols, start)
        return -language_model.outputs(weights, states.reshape(-1, language_model.UNITS), symbols[::-1].ravel())[0].sum()

    grads = {k: np.zeros_like(v) for k, v in weights.items()}
    states, kept = language_model.run_window(weights, symbols, start)
    _, back = language_model.outputs(weights, states.reshape(-1, language_model.UNITS), symbols[::-1].ravel(), grads)
    seen, rows = language_model.go_back(weights, symbols, kept, back.reshape(states.shape), grads)
    grads["embedding"][seen] = rows
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value, step = weights[name][at], 1e-2
        weights[name][at] = value + step
        above = loss()
        weights[name][at] = value - step
        assert (above - loss()) / (2 * step) == pytest.approx(g[at], rel=0.02), name
        weights[name][at] = value


def test_a_very_long_text_beside_short_ones_needs_little_memory():
    """A table of all texts by the longest one's length would take gigabytes."""
    _, weights = small_model(3000)
    rng = np.random.default_rng(3)
    sequences = [rng.integers(0, 3000, n).astype(np.int32) for n in [200_000] + [20] * 2047]
    tracemalloc.start()
    found = language_model.log_likelihoods(weights, sequences)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    alone = language_model.log_likelihoods(weights, sequences[:1])
    assert found[0] == pytest.approx(alone[0], rel=1e-5) and (found < 0).all()


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for found in (
        exact_dedup.duplicate_groups(none), exact_dedup.drop_duplicates(none), simhash.near_duplicates(none),
        suffix_dedup.remove_repeats(none), bpe.encode_texts(none, path), language_model.score_documents(none),
        quality_rules.text_statistics(none),
    ):
        assert found.count() == 0
    keyed = mixing.keyed_sizes(none, 1)
    assert mixing.mix(none, mixing.source_cuts(keyed, mixing.source_budgets(keyed)), 1).count() == 0


def test_rules_find_a_rare_kind_of_poor_text(spark):
    """One text in a hundred is poor, and louder than every good one; good ones are loud too."""
    rows = [(i, 100, 500, 0, 0, 0, 60 + i % 40 if i % 100 == 7 else i % 50, int(i % 100 != 7)) for i in range(6000)]
    df = spark.createDataFrame(
        rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_loud long, quality int"
    )
    kept = df.where(quality_rules.verdict(quality_rules.learn_rules(df)))
    assert kept.count() == 5940 and kept.where("quality = 0").count() == 0


def test_an_imprecise_rule_does_not_end_learning(spark):
    """Half of the texts with symbols are poor, which no rule can settle; all short words are."""
    rows = [(i, 100, 100 if i % 50 == 3 else 500, 40 if i % 4 == 0 else 0, 0, 0, 0, int(not (i % 50 == 3 or i % 8 == 0))) for i in range(4000)]
    df = spark.createDataFrame(
        rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_loud long, quality int"
    )
    kept = quality_rules.verdict(quality_rules.learn_rules(df))
    assert df.where(~kept).select("doc_id").distinct().count() == 80 == df.where(~kept & (F.col("word_chars") == 100)).count()
