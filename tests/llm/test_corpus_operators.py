"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, names, numbers and keys in here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import keep_one_of_each_group
from ticketlens.llm.decontamination import find_benchmark_passages
from ticketlens.llm.importance import resample_by_importance
from ticketlens.llm.language_model import score_texts, train_language_model
from ticketlens.llm.near_duplicates import near_duplicates
from ticketlens.llm.pieces import decode_pieces, encode_pieces
from ticketlens.llm.surrogates import replace_personal_data
from ticketlens.llm.top_products import search_top_products
from ticketlens.llm.toxicity import learn_toxicity, score_toxicity
from ticketlens.llm.url_filters import judge_urls

WORDS = [a + b for a in "ba de fi go lu mo na pe ri so tu va".split() for b in "bel dan fer gor lim nus".split()]


def made_text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_rows(spark):
    """Null ids and texts, repeated rows, white space only, one word, and columns with clashing names."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "one"), (5, made_text(1, 5000)), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", *[F.lit(0).alias(c) for c in ("id", "node", "key", "n", "ids", "size")]
    )


def test_series_of_revisions_stay_one_group(spark):
    """Each text is a revision of the one before, so the first and last have little in common."""
    rng, texts = random.Random(9), {}
    for series in range(4):
        words = made_text(series + 50, 150).split()
        for revision in range(60):
            words[rng.randrange(len(words))] = rng.choice(WORDS) + str(revision)
            words[rng.randrange(len(words))] = rng.choice(WORDS) + str(revision)
            texts[series * 100 + revision] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates(rows, words=3, similarity=0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 100 * 100 for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), {}
    for group in range(12):
        base = made_text(group, 120).split()
        for copy in range(8):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts[group * 10 + copy] = " ".join(words)
    texts |= {900: "", 901: "", 902: "A b", 903: "a  B"}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} for i, t in texts.items() if (w := t.lower().split())}
    groups = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((groups[a], groups[b]))
                groups = {i: low if g == high else g for i, g in groups.items()}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=3, similarity=0.85)
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r.component_id for i, r in rows.items()} == groups
    assert all(r.n_shingles == len(sets.get(i, ())) and r.kept == (groups[i] == i) for i, r in rows.items())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (made_text(80 + k, 60) for k in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, ""), (4, ""), (None, None)]
    found = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    expected = [(1, a), (2, b), (3, c), (None, d), (4, ""), (4, ""), (None, None)]
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)


def test_texts_revised_step_by_step_are_one_group(spark):
    """Each text is close to the one before it only, so most links are between texts that lead no bucket."""
    rng, words, texts = random.Random(3), made_text(70, 50).split(), []
    for _ in range(100):
        texts.append(" ".join(words))
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, similarity=0.85)
    assert {r.component_id for r in found.collect()} == {0}


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(5)
    texts = ["", "  a  b ", "▁▁x", "<s></s><0x41>", "日本 😀\x00", "a" * 500, "don't stop. 3,141|5\n\nOK"]
    texts += ["".join(rng.choice("ab eth▁ \n.,é😀") for _ in range(60)) for _ in range(300)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string")
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in decode_pieces(encode_pieces(rows)).collect():
        text = texts[r.doc_id] if r.doc_id >= 0 else ""
        expected = library.encode(text, add_eos=True)
        assert r.ids == expected and r.decoded == library.decode(expected)


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/", "allow"), ("com", "/", "block")]
    urls = ["http://A.com/xy?q", "https://c.a.com/x", "http://b.a.com/x", "http://a.com", "http://aa.com/x#f", "a.com/x", None, "http://b.org/"]
    frame = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert found["http://A.com/xy?q"] == ("a.com", "/xy", "a.com/x", "block")
    assert found["https://c.a.com/x"][2:] == ("a.com/x", "block")
    assert found["http://b.a.com/x"][2:] == ("b.a.com/", "allow")
    assert found["http://a.com"] == ("a.com", "", None, "allow")
    assert found["http://aa.com/x#f"][1:] == ("/x", "com/", "block")
    assert found["a.com/x"] == found[None] == ("", "", None, "allow")


def test_benchmark_passages_survive_replaced_words(spark):
    item = made_text(40, 30)
    changed = item.upper().split()
    changed[9] = changed[20] = "OTHER"
    texts = [made_text(1, 50) + "\n" + item, " ".join(changed), " ".join(item.split()[:8]), made_text(2, 400), "", None]
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, made_text(2, 30))], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), benchmark)
    assert {r.doc_id: r.benchmark_items for r in found.collect()} == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: []}


def test_passages_with_a_fifth_of_the_words_replaced_anywhere(spark):
    item, texts = made_text(41, 15).split(), []
    for n in (1, 2, 3):
        for places in combinations(range(15), n):
            texts.append(" ".join(["before", *("OTHER" if k in places else w for k, w in enumerate(item)), "after"]))
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame([(t,) for t in texts], "text string"), benchmark)
    assert found.where("size(benchmark_items) = 1").count() == len(texts) == 575


def test_toxic_words_are_learned_from_document_labels(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = made_text(1000 + i, 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = "zorgling" + rng.choice(["", "s", "en"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled.where("doc_id < 300"))
    found = score_toxicity(labelled.where("doc_id >= 300").withColumn("copy", F.col("text")), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in found)
    assert all(r.copy[s.start : s.end].startswith("zorgling") for r in found for s in r.toxic_spans)


def test_surrogates_keep_type_format_and_identity(spark):
    texts = ["Call +1 (613) 555-3280, a.b@x.org", "1 613 555-3280 A.B@x.org 10.1.2.3", "Frau Anna Muster 4111111111111111", None, "", "3.14 on 2024-01-01"]
    found = [r.text for r in replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()]
    assert found[3:] == texts[3:]
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert digits(found[0])[:11] == digits(found[1])[:11] != "16135553280"
    assert found[0].split(", ")[1] == found[1].split()[3] != "a.b@x.org"
    assert found[2].startswith("Frau ") and "Muster" not in found[2]
    card = [int(c) for c in found[2].split()[-1]]
    assert len(card) == 16 and sum(card[1::2] + [d * 2 // 10 + d * 2 % 10 for d in card[::2]]) % 10 == 0


def test_a_family_shares_its_name_and_its_members_differ(spark):
    given = [a + b for a in ("Al", "Be", "Cor", "Do", "Em", "Fa") for b in ("bin", "dor", "gan", "la", "mir", "na", "ric")]
    texts = ["Mr John Smith met Mr Smith.", "Mr. Smith, Mr. John Smith", "Mr Jones"] + [f"Mr {name} Smith" for name in given]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.text for r in replace_personal_data(rows, "k").collect()}
    first, last = re.fullmatch(r"Mr (\S+) (\w+) met Mr \2\.", found[0]).groups()
    assert (first, last) != ("John", "Smith") and found[1] == f"Mr. {last}, Mr. {first} {last}"
    assert last not in found[2]
    names = {found[i] for i in range(3, len(texts))} | {f"Mr {first} {last}"}
    assert len(names) == len(given) + 1 and all(name.endswith(f" {last}") for name in names)


def test_very_long_words_and_addresses(spark):
    texts = ["x" * 1_000_000, "a@" + "b." * 2000, "a@" + "b." * 2000 + "org", "1." * 100_000, "Aa-" * 100_000, "token=" + "x" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.text for r in replace_personal_data(rows, "k").collect()}
    assert [found[i] == texts[i] for i in range(6)] == [True, True, False, True, True, False]


def test_secrets_in_any_case_and_quotes_and_addresses_after_phone_numbers(spark):
    key = "9233A8EC" * 5  # made up for the test, as are all values below
    texts = [f'TOKEN = "{key}"', 'password = "hunter-two"', '{"Secret": "abcdefgh"}', key, "+1 (826) 555-4081 190.137.223.204"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.text for r in replace_personal_data(rows, "k").collect()}
    assert re.fullmatch('TOKEN = "[0-9A-F]{40}"', found[0]) and key not in found[0]
    assert re.fullmatch('password = "[a-z]{6}-[a-z]{3}"', found[1]) and "hunter" not in found[1]
    assert re.fullmatch('{"Secret": "[a-z]{8}"}', found[2]) and "abcdefgh" not in found[2]
    assert re.fullmatch("[0-9A-F]{40}", found[3]) and found[3] != key
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4} \d+(\.\d+){3}", found[4])
    assert "555-4081" not in found[4] and "137.223" not in found[4]


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-30, 30, (300, 8)) / 64
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8)]
    found = search_top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    whole = np.floor(vectors * 64).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_language_model_equals_plain_counts_and_sums_to_one(spark):
    texts = ["a b a b c", "b c d", "A b", None, "a c a b"]
    model = train_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    pairs, words = Counter(), Counter()
    for text in texts:
        tokens = ["<start>", *(text or "").lower().split(), "<end>"]
        words.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:], strict=False))
    assert (model.tokens, model.types) == (sum(words.values()), len(words))
    before = Counter(w for _, w in pairs)

    def smoothed(counts: Counter, key, total: int, followers: list[int], discounts, lower: float) -> float:
        back = sum(discounts[min(n, 3)] for n in followers) / total if total else 1.0
        return max(counts[key] - discounts[min(counts[key], 3)], 0) / max(total, 1) + back * lower

    def chance(word: str, history: str) -> float:
        lower = smoothed(before, word, len(pairs), list(before.values()), model.word_discounts, 1 / (len(words) + 1))
        after = [n for (first, _), n in pairs.items() if first == history]
        return smoothed(pairs, (history, word), sum(after), after, model.pair_discounts, lower)

    for history in ("<start>", "a", "c", "new"):
        assert sum(chance(w, history) for w in [*words, "new"]) == pytest.approx(1)
    asked = ["", "a b", "new", "c new a", "d d"]
    for r in score_texts(spark.createDataFrame([(t, t) for t in asked], "asked string, text string"), model).collect():
        tokens = ["<start>", *r.asked.split(), "<end>"]
        expected = sum(np.log10(chance(w, v)) for v, w in zip(tokens, tokens[1:], strict=False))
        assert r.lm_score == pytest.approx(expected)


def test_resampling_keeps_the_share_and_prefers_the_target(spark):
    good = [(i, made_text(i, 80), True if i < 100 else None) for i in range(300)]
    junk = [(i, " ".join(f"{w}###" for w in made_text(i, 80).split()), None) for i in range(300, 400)]
    rows = spark.createDataFrame(good + junk, "doc_id long, text string, good boolean")
    found = resample_by_importance(rows, rows.where("good"), 0.75).collect()
    assert len(found) == 400 and {r.doc_id for r in found if r.kept} == set(range(300))


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, empty):
    rows = odd_rows(spark).where(F.lit(not empty))
    n = 0 if empty else 8
    benchmark = spark.createDataFrame([(1, made_text(1, 40))], "item_id long, text string")
    assert near_duplicates(rows).count() == n
    assert decode_pieces(encode_pieces(rows)).count() == n
    assert find_benchmark_passages(rows, benchmark).where("size(benchmark_items) > 0").count() == n // 8
    assert score_toxicity(rows, learn_toxicity(rows.withColumn("toxic", F.lit(None).cast("int")))).count() == n
    assert replace_personal_data(rows, "k").columns == rows.columns
    assert score_texts(rows, train_language_model(rows)).count() == n
    assert resample_by_importance(rows, rows.limit(0), 0.5).where("kept").count() == n // 2
